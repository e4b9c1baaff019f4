WITH offers AS (
    FROM kv_commands
    WHERE op IN ('SET', 'DEL') AND regexp_full_match(entry_key, 'offer:[^:]*:[^:]*')
    QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY seq DESC) = 1
)
SELECT customer_id, email, store_id, split_part(entry_key, ':', 3) AS product_code, payload AS offer,
       favorite_code IS NOT DISTINCT FROM product_code AS is_favorite
FROM store_customers JOIN offers ON store_id = split_part(entry_key, ':', 2)
WHERE email <> '' AND op = 'SET'
  AND (ttl_seconds IS NULL OR issued_at + to_seconds(ttl_seconds) > (SELECT max(issued_at) FROM kv_commands))
