WITH sound_stores AS (
    SELECT * FROM stores QUALIFY count(*) OVER (PARTITION BY store_id) = 1
), single_customers AS (
    SELECT * FROM store_customers QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), sound_customers AS (
    SELECT * FROM single_customers SEMI JOIN sound_stores USING (store_id)
), sound_purchases AS (
    SELECT DISTINCT * FROM purchases SEMI JOIN sound_customers USING (customer_id)
), sound_lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM purchase_lines) SEMI JOIN sound_purchases USING (purchase_id)
    WHERE product_code IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY purchase_id, store_id, product_code) = 1
), valid_raw_purchases AS (
    SELECT * FROM purchases SEMI JOIN store_customers USING (customer_id)
    QUALIFY count(*) OVER (PARTITION BY purchase_id) = 1
), valid_raw_lines AS (
    SELECT * FROM purchase_lines SEMI JOIN purchases USING (purchase_id)
    WHERE product_code IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY purchase_id, store_id, product_code) = 1
), counts(table_name, raw_rows, valid_rows, repaired_rows) AS (
    SELECT 'stores', count(*), (SELECT count(*) FROM sound_stores), (SELECT count(*) FROM sound_stores)
    FROM stores
    UNION ALL
    SELECT 'store_customers', count(*),
           (SELECT count(*) FROM single_customers SEMI JOIN stores USING (store_id)),
           (SELECT count(*) FROM sound_customers)
    FROM store_customers
    UNION ALL
    SELECT 'purchases', count(*), (SELECT count(*) FROM valid_raw_purchases),
           (SELECT count(*) FROM sound_purchases)
    FROM purchases
    UNION ALL
    SELECT 'purchase_lines', count(*), (SELECT count(*) FROM valid_raw_lines),
           (SELECT count(*) FROM sound_lines)
    FROM purchase_lines
)
SELECT 1 AS load_no, table_name, repaired_rows AS rows_offered, 0 AS bad_rows, repaired_rows AS rows_visible
FROM counts
UNION ALL
SELECT 2, table_name, raw_rows, raw_rows - valid_rows,
       if(bool_and(raw_rows = valid_rows) OVER (), raw_rows, repaired_rows)
FROM counts
