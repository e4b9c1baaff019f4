WITH bought AS (
    SELECT DISTINCT purchase_id, purchased_at, store_id
    FROM purchases JOIN store_customers USING (customer_id)
), users AS (
    SELECT address_id FROM stores UNION ALL SELECT address_id FROM store_customers
), findings(check_no) AS (
    SELECT 1 FROM store_customers GROUP BY store_id HAVING count(*) > 1000
    UNION ALL
    SELECT 2 FROM recipe_lines GROUP BY filling_id HAVING count(*) > 6
    UNION ALL
    SELECT 3 FROM products LEFT JOIN product_subtypes USING (store_id, product_code)
    GROUP BY store_id, product_code HAVING count(*) FILTER (subtype IN ('S', 'R')) <> 1
    UNION ALL
    SELECT 4 FROM store_customers c
    ANTI JOIN products p ON p.store_id = c.store_id AND product_code = favorite_code
    WHERE favorite_code IS NOT NULL
    UNION ALL
    SELECT 5 FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN bought b USING (purchase_id)
    WHERE l.store_id <> b.store_id
    UNION ALL
    SELECT 6 FROM (SELECT DISTINCT * FROM purchases) ANTI JOIN purchase_lines USING (purchase_id)
    UNION ALL
    SELECT 7 FROM bought JOIN stores USING (store_id) WHERE purchased_at < opened_on::TIMESTAMP
    UNION ALL
    SELECT 8 FROM addresses ANTI JOIN users USING (address_id)
    UNION ALL
    SELECT 9 FROM addresses JOIN users USING (address_id) GROUP BY address_id HAVING count(*) > 1
    UNION ALL
    SELECT 10 FROM streets WHERE district_name IS NULL
    UNION ALL
    SELECT 10 FROM addresses ANTI JOIN streets USING (street_id)
    UNION ALL
    SELECT 11 FROM addresses WHERE door_number <= 0
)
SELECT n::INT AS check_no, count(f.check_no) AS violations
FROM range(1, 12) r(n) LEFT JOIN findings f ON f.check_no = n
GROUP BY n
