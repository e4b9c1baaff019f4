SELECT entry_key, payload, seq AS last_seq
FROM kv_commands
WHERE op IN ('SET', 'DEL')
QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY seq DESC) = 1 AND op = 'SET'
