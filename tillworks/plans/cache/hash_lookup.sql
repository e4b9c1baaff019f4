WITH fields AS (
    SELECT * FROM kv_commands w
    WHERE op = 'HSET' AND field_name IS NOT NULL
      AND NOT EXISTS (FROM kv_commands d WHERE d.op = 'DEL' AND d.entry_key = w.entry_key AND d.seq > w.seq)
    QUALIFY row_number() OVER (PARTITION BY entry_key, field_name ORDER BY seq DESC) = 1
)
SELECT r.seq, entry_key, r.op,
       max(f.payload) FILTER (r.op = 'HGET' AND f.field_name = r.field_name) AS reply,
       if(r.op = 'HGETALL',
          coalesce(list({'field_name': f.field_name, 'payload': f.payload} ORDER BY f.field_name)
                       FILTER (f.seq IS NOT NULL), []),
          NULL) AS record_fields
FROM (SELECT DISTINCT * FROM kv_commands WHERE op IN ('HGET', 'HGETALL')) r
LEFT JOIN fields f USING (entry_key)
GROUP BY r.seq, entry_key, r.op
