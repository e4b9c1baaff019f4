WITH deciding AS (
    SELECT *, epoch_us(issued_at) + ttl_seconds::BIGINT * 1000000 - epoch_us(TIMESTAMP '2026-06-09 18:00:00')
               AS micros_left
    FROM kv_commands
    WHERE op IN ('SET', 'DEL') AND issued_at <= TIMESTAMP '2026-06-09 18:00:00'
    QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY seq DESC) = 1
        AND bool_or(op = 'SET') OVER (PARTITION BY entry_key)
)
SELECT entry_key,
       CASE WHEN op = 'DEL' THEN 'deleted' WHEN ttl_seconds IS NULL THEN 'permanent'
            WHEN micros_left > 0 THEN 'live' ELSE 'expired' END AS key_state,
       CASE key_state WHEN 'live' THEN micros_left // 1000000 WHEN 'permanent' THEN -1 ELSE -2 END
           AS seconds_left,
       if(key_state IN ('live', 'permanent'), payload, NULL) AS payload
FROM deciding
