WITH bad_addresses AS (SELECT * FROM addresses WHERE door_number <= 0),
gone_stores AS (SELECT * FROM stores WHERE opened_on < DATE '2010-01-01'),
gone_purchases AS (
    SELECT * FROM purchases JOIN store_customers USING (customer_id) SEMI JOIN gone_stores USING (store_id)
), blocking(request_name, child_table, parent_key) AS (
    SELECT 'district', 'addresses', street_id::VARCHAR
    FROM addresses JOIN streets USING (street_id) WHERE district_name = 'Quintalba'
    UNION ALL
    SELECT 'address', 'stores', address_id::VARCHAR FROM stores SEMI JOIN bad_addresses USING (address_id)
    UNION ALL
    SELECT 'address', 'store_customers', address_id::VARCHAR
    FROM store_customers SEMI JOIN bad_addresses USING (address_id)
    UNION ALL
    SELECT 'filling', 'product_subtypes', filling_id::VARCHAR
    FROM product_subtypes
    WHERE filling_id IN (SELECT filling_id FROM recipe_lines GROUP BY ALL HAVING count(*) > 6)
    UNION ALL
    SELECT 'store', 'purchase_lines', store_id || ':' || product_code
    FROM purchase_lines
    SEMI JOIN products USING (store_id, product_code)
    SEMI JOIN gone_stores USING (store_id)
    ANTI JOIN gone_purchases USING (purchase_id)
)
SELECT *, count(*) AS blocking_rows FROM blocking GROUP BY ALL
