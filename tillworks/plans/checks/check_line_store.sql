SELECT purchase_id, l.store_id AS line_store_id, c.store_id AS customer_store_id, count(*) AS line_count
FROM (SELECT DISTINCT * FROM purchase_lines) l
JOIN (SELECT DISTINCT * FROM purchases) USING (purchase_id)
JOIN store_customers c USING (customer_id)
WHERE l.store_id <> c.store_id
GROUP BY ALL
