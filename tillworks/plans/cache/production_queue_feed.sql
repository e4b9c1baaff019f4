SELECT 'queue:' || store_id AS entry_key,
       row_number() OVER (PARTITION BY store_id ORDER BY purchase_id, product_code, quantity_kg) - 1
           AS queue_position,
       '{"purchase_id":' || purchase_id || ',"product_code":' || to_json(product_code)
           || ',"kg":' || quantity_kg || '}' AS message,
       purchase_id, product_code, quantity_kg AS kg
FROM (SELECT DISTINCT * FROM purchase_lines)
WHERE product_code IS NOT NULL AND quantity_kg IS NOT NULL
