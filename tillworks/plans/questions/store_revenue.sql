SELECT store_id, count(amount) AS line_count, coalesce(sum(amount), 0)::DECIMAL(31, 5) AS revenue
FROM stores
LEFT JOIN (SELECT DISTINCT *, quantity_kg::DECIMAL(19, 3) * unit_price AS amount FROM purchase_lines) USING (store_id)
GROUP BY store_id
