SELECT store_id, strftime(purchased_at, '%Y-%m') AS sale_month,
       sum(quantity_kg::DECIMAL(19, 3) * unit_price) AS revenue, count(DISTINCT purchase_id) AS purchase_count,
       max(CASE WHEN received_at < TIMESTAMP '2026-01-01' THEN 1
                WHEN received_at < TIMESTAMP '2026-05-01' THEN 2
                ELSE 3 END) AS last_batch
FROM (SELECT DISTINCT * FROM purchase_lines) JOIN (SELECT DISTINCT * FROM purchases) USING (purchase_id)
WHERE quantity_kg IS NOT NULL AND unit_price IS NOT NULL AND purchased_at IS NOT NULL
GROUP BY ALL
