SELECT r.seq, r.entry_key,
       CASE WHEN w.op IS DISTINCT FROM 'SET' THEN 'absent'
            WHEN r.issued_at >= w.issued_at + to_seconds(w.ttl_seconds) THEN 'expired'
            ELSE 'hit' END AS outcome,
       if(outcome = 'hit', w.payload, NULL) AS reply, w.seq AS source_seq
FROM (SELECT DISTINCT * FROM kv_commands WHERE op = 'GET') r
ASOF LEFT JOIN (SELECT DISTINCT * FROM kv_commands WHERE op IN ('SET', 'DEL')) w
    ON w.entry_key = r.entry_key AND r.seq > w.seq
