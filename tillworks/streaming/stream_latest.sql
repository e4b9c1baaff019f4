SELECT entry_key, seq AS last_seq, op = 'DEL' AS deleted, if(op = 'SET', payload, NULL) AS payload
FROM kv_commands
WHERE op IN ('SET', 'DEL')
QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY seq DESC) = 1
