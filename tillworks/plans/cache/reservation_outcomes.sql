WITH writes AS (
    SELECT *, coalesce(issued_at + to_seconds(ttl_seconds), 'infinity') AS deadline,
           if(lead(issued_at) OVER by_key < deadline, lead(op) OVER by_key, NULL) AS ended_by,
           deadline <= (SELECT max(issued_at) FROM kv_commands) AS is_due
    FROM (SELECT DISTINCT * FROM kv_commands)
    WHERE op IN ('SET', 'DEL') AND entry_key SIMILAR TO 'reservation:[^:]*:[^:]*'
    WINDOW by_key AS (PARTITION BY entry_key ORDER BY seq)
)
SELECT split_part(entry_key, ':', 2) AS store_id, count(*) AS holds,
       count(*) FILTER (ended_by = 'DEL') AS confirmed, count(*) FILTER (ended_by = 'SET') AS renewed,
       count(*) FILTER (ended_by IS NULL AND is_due) AS lapsed,
       count(*) FILTER (ended_by IS NULL AND NOT is_due) AS still_open
FROM writes
WHERE op = 'SET'
GROUP BY ALL
