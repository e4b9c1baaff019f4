SELECT store_id, purchased_at::DATE AS sale_date, count(*) AS line_count, sum(quantity_kg) AS total_kg,
       sum(quantity_kg::DECIMAL(19, 3) * unit_price) AS revenue
FROM (SELECT DISTINCT * FROM purchase_lines) JOIN (SELECT DISTINCT * FROM purchases) USING (purchase_id)
WHERE quantity_kg IS NOT NULL AND unit_price IS NOT NULL AND purchased_at IS NOT NULL
GROUP BY ALL
