WITH cached AS (
    SELECT *, if(payload SIMILAR TO '[0-9]{1,8}(\.[0-9]{1,2})?', try_cast(payload AS DECIMAL(10, 2)), NULL)
               AS price
    FROM kv_commands w
    WHERE (op = 'SET' OR (op = 'HSET' AND field_name = 'price_per_kg'))
      AND NOT EXISTS (FROM kv_commands d WHERE d.op = 'DEL' AND d.entry_key = w.entry_key AND d.seq > w.seq)
    QUALIFY row_number() OVER (PARTITION BY entry_key, op ORDER BY seq DESC) = 1
), compared AS (
    SELECT store_id, product_code, price_per_kg, r.payload AS record_price, p.payload AS plain_price,
           r.payload IS NOT NULL AND (r.price = price_per_kg) IS NOT TRUE AS in_record,
           p.payload IS NOT NULL AND (p.price = price_per_kg) IS NOT TRUE AS in_plain
    FROM products
    LEFT JOIN cached r ON r.op = 'HSET' AND r.entry_key = 'product:' || store_id || ':' || product_code
    LEFT JOIN cached p ON p.op = 'SET' AND p.entry_key = 'price:' || store_id || ':' || product_code
)
SELECT * EXCLUDE (in_record, in_plain), if(in_record, if(in_plain, 'both', 'record'), 'plain') AS drift
FROM compared
WHERE in_record OR in_plain
