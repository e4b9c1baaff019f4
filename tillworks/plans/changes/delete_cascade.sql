WITH gone_stores AS (SELECT * FROM stores WHERE opened_on < DATE '2010-01-01'),
gone_products AS (SELECT * FROM products SEMI JOIN gone_stores USING (store_id)),
gone_subtypes AS (SELECT * FROM product_subtypes SEMI JOIN gone_products USING (store_id, product_code)),
gone_customers AS (SELECT * FROM store_customers SEMI JOIN gone_stores USING (store_id)),
gone_purchases AS (SELECT * FROM purchases SEMI JOIN gone_customers USING (customer_id)),
gone_lines AS (SELECT * FROM purchase_lines SEMI JOIN gone_purchases USING (purchase_id)),
counts(table_name, rows_before, rows_deleted) AS (
    SELECT 'stores', count(*), (SELECT count(*) FROM gone_stores) FROM stores
    UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM gone_products) FROM products
    UNION ALL SELECT 'product_subtypes', count(*), (SELECT count(*) FROM gone_subtypes) FROM product_subtypes
    UNION ALL SELECT 'store_customers', count(*), (SELECT count(*) FROM gone_customers) FROM store_customers
    UNION ALL SELECT 'purchases', count(*), (SELECT count(*) FROM gone_purchases) FROM purchases
    UNION ALL SELECT 'purchase_lines', count(*), (SELECT count(*) FROM gone_lines) FROM purchase_lines
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
