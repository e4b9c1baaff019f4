SELECT seq AS set_seq, entry_key, payload, issued_at + to_seconds(ttl_seconds) AS expires_at
FROM (SELECT DISTINCT * FROM kv_commands WHERE op IN ('SET', 'DEL'))
QUALIFY op = 'SET'
    AND (lead(issued_at) OVER (PARTITION BY entry_key ORDER BY seq) < expires_at) IS NOT TRUE
    AND expires_at <= (SELECT max(issued_at) FROM kv_commands)
