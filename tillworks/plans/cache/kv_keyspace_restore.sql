WITH since_delete AS (
    SELECT DISTINCT * FROM kv_commands w
    WHERE NOT EXISTS (FROM kv_commands d WHERE d.op = 'DEL' AND d.entry_key = w.entry_key AND d.seq > w.seq)
), surplus AS (
    -- A queue ends with as many items as the largest surplus of pushes in any tail of its log.
    SELECT *, sum(if(op = 'RPUSH', 1, -1)) OVER (PARTITION BY entry_key ORDER BY seq DESC) AS in_tail
    FROM since_delete
    WHERE op IN ('RPUSH', 'LPOP')
)
SELECT entry_key, 'plain' AS entry_type, 1::BIGINT AS entry_size, seq AS last_write_seq
FROM since_delete
WHERE op = 'SET'
QUALIFY seq = max(seq) OVER (PARTITION BY entry_key)
    AND (issued_at + to_seconds(ttl_seconds) <= (SELECT max(issued_at) FROM kv_commands)) IS NOT TRUE
UNION ALL
SELECT entry_key, 'record', count(DISTINCT field_name), max(seq)
FROM since_delete WHERE op = 'HSET' AND field_name IS NOT NULL GROUP BY entry_key
UNION ALL
SELECT entry_key, 'queue', max(in_tail)::BIGINT, max(seq) FILTER (op = 'RPUSH')
FROM surplus GROUP BY entry_key HAVING max(in_tail) > 0
