WITH unmatched(child_table, parent_table, missing_key) AS (
    SELECT 'addresses', 'streets', street_id::VARCHAR FROM addresses ANTI JOIN streets USING (street_id)
    UNION ALL
    SELECT 'stores', 'addresses', address_id::VARCHAR FROM stores ANTI JOIN addresses USING (address_id)
    UNION ALL
    SELECT 'store_customers', 'addresses', address_id::VARCHAR
    FROM store_customers ANTI JOIN addresses USING (address_id)
    UNION ALL
    SELECT 'products', 'stores', store_id FROM products ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'store_customers', 'stores', store_id FROM store_customers ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'product_subtypes', 'products', store_id || ':' || product_code
    FROM product_subtypes ANTI JOIN products USING (store_id, product_code)
    UNION ALL
    SELECT 'purchase_lines', 'products', store_id || ':' || product_code
    FROM purchase_lines ANTI JOIN products USING (store_id, product_code)
    UNION ALL
    SELECT 'store_customers', 'products', c.store_id || ':' || c.favorite_code
    FROM store_customers c ANTI JOIN products p ON p.store_id = c.store_id AND product_code = favorite_code
    UNION ALL
    SELECT 'product_subtypes', 'recipe_lines', filling_id::VARCHAR
    FROM product_subtypes ANTI JOIN recipe_lines USING (filling_id)
    UNION ALL
    SELECT 'purchases', 'store_customers', customer_id::VARCHAR
    FROM purchases ANTI JOIN store_customers USING (customer_id)
    UNION ALL
    SELECT 'purchase_lines', 'purchases', purchase_id::VARCHAR
    FROM purchase_lines ANTI JOIN purchases USING (purchase_id)
)
SELECT *, count(*) AS child_rows FROM unmatched WHERE missing_key IS NOT NULL GROUP BY ALL
