WITH headers AS (
    SELECT DISTINCT * FROM purchases
), lines AS (
    SELECT DISTINCT * FROM purchase_lines
), good_customers AS (
    SELECT c.*
    FROM (SELECT * FROM store_customers QUALIFY count(*) OVER (PARTITION BY store_id, document_no) = 1) c
    SEMI JOIN stores USING (store_id)
    SEMI JOIN addresses USING (address_id)
    LEFT JOIN products p ON p.store_id = c.store_id AND product_code = favorite_code
    WHERE email IS NOT NULL AND document_no IS NOT NULL
      AND (birth_date > DATE '2026-06-09') IS NOT TRUE
      AND favorite_code IS NOT DISTINCT FROM product_code
), good_purchases AS (
    SELECT * FROM headers SEMI JOIN good_customers USING (customer_id)
    WHERE purchased_at < TIMESTAMP '2026-06-10'
), good_lines AS (
    SELECT *
    FROM (SELECT * FROM lines QUALIFY count(*) OVER (PARTITION BY purchase_id, store_id, product_code) = 1)
    SEMI JOIN good_purchases USING (purchase_id)
    SEMI JOIN products USING (store_id, product_code)
    WHERE quantity_kg > 0 AND unit_price > 0
), counts(table_name, rows_read, different, rows_loaded) AS (
    SELECT 'store_customers', count(*), count(*), (SELECT count(*) FROM good_customers) FROM store_customers
    UNION ALL
    SELECT 'purchases', count(*), (SELECT count(*) FROM headers), (SELECT count(*) FROM good_purchases)
    FROM purchases
    UNION ALL
    SELECT 'purchase_lines', count(*), (SELECT count(*) FROM lines), (SELECT count(*) FROM good_lines)
    FROM purchase_lines
)
SELECT table_name, rows_read, rows_read - different AS copies_dropped,
       different - rows_loaded AS rows_quarantined, rows_loaded
FROM counts
