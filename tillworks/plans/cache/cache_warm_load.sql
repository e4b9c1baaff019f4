WITH entries(entry_key, field_name, payload) AS (
    SELECT 'customer:' || customer_id, unnest(['first_name', 'last_name', 'email', 'phone', 'store_id']),
           unnest([first_name, last_name, email, phone, store_id])
    FROM store_customers
    UNION ALL
    SELECT 'product:' || store_id || ':' || product_code, unnest(['product_name', 'kind', 'price_per_kg']),
           unnest([product_name, kind, price_per_kg::VARCHAR])
    FROM products
    UNION ALL
    SELECT 'price:' || store_id || ':' || product_code, '', price_per_kg::VARCHAR FROM products
)
SELECT * FROM entries WHERE payload IS NOT NULL
