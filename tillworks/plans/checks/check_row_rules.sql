WITH cells(table_name, row_key, column_name, is_missing, is_invalid) AS (
    SELECT 'addresses', address_id::VARCHAR, 'door_number', door_number IS NULL, door_number <= 0
    FROM addresses
    UNION ALL
    SELECT 'stores', store_id, unnest(['phone', 'opened_on']), unnest([phone IS NULL, false]),
           unnest([false, opened_on > DATE '2026-06-09'])
    FROM stores
    UNION ALL
    SELECT 'products', store_id || ':' || product_code, unnest(['price_per_kg', 'kind']),
           unnest([price_per_kg IS NULL, kind IS NULL]), unnest([price_per_kg <= 0, kind NOT IN ('S', 'R')])
    FROM products
    UNION ALL
    SELECT 'product_subtypes', store_id || ':' || product_code, 'avg_daily_kg', false, avg_daily_kg < 0
    FROM product_subtypes
    UNION ALL
    SELECT 'recipe_lines', filling_id || ':' || ingredient_id, 'quantity_kg', false, quantity_kg <= 0
    FROM recipe_lines
    UNION ALL
    SELECT 'store_customers', customer_id::VARCHAR, unnest(['document_no', 'email', 'birth_date']),
           unnest([document_no IS NULL, email IS NULL, false]),
           unnest([false, false, birth_date > DATE '2026-06-09'])
    FROM store_customers
    UNION ALL
    SELECT 'purchases', purchase_id::VARCHAR, unnest(['customer_id', 'purchased_at']),
           unnest([customer_id IS NULL, purchased_at IS NULL]),
           unnest([false, purchased_at >= TIMESTAMP '2026-06-10'])
    FROM purchases
    UNION ALL
    SELECT 'purchase_lines', concat(purchase_id, ':', store_id, ':', product_code),
           unnest(['product_code', 'quantity_kg', 'unit_price']),
           unnest([product_code IS NULL, quantity_kg IS NULL, unit_price IS NULL]),
           unnest([false, quantity_kg <= 0, unit_price <= 0])
    FROM purchase_lines
)
SELECT table_name, row_key, column_name, if(is_missing, 'missing', 'invalid') AS problem, count(*) AS bad_rows
FROM cells
WHERE is_missing OR is_invalid
GROUP BY ALL
