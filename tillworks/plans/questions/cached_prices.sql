SELECT entry_key, payload,
       if(payload SIMILAR TO '[0-9]{1,8}(\.[0-9]{1,2})?', try_cast(payload AS DECIMAL(10, 2)), NULL)
           AS price_per_kg,
       (price_per_kg * 100)::BIGINT AS cents
FROM kv_commands
WHERE op IN ('SET', 'DEL') AND starts_with(entry_key, 'price:')
QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY seq DESC) = 1 AND op = 'SET'
