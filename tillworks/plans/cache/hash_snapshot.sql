WITH fields AS (
    SELECT * FROM kv_commands w
    WHERE op = 'HSET' AND field_name IS NOT NULL
      AND NOT EXISTS (FROM kv_commands d WHERE d.op = 'DEL' AND d.entry_key = w.entry_key AND d.seq > w.seq)
    QUALIFY row_number() OVER (PARTITION BY entry_key, field_name ORDER BY seq DESC) = 1
)
SELECT entry_key, list({'field_name': field_name, 'payload': payload} ORDER BY field_name) AS record_fields,
       max(seq) AS last_seq
FROM fields
GROUP BY entry_key
