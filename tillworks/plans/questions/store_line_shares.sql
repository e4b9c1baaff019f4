SELECT store_id, count(purchase_id) AS line_count, any_value(total) AS all_lines,
       round((100000 * line_count // all_lines) * 0.001, 2)::DECIMAL(5, 2) AS share_pct
FROM (SELECT store_id, (SELECT count(*) FROM purchase_lines) AS total FROM stores)
LEFT JOIN purchase_lines USING (store_id)
GROUP BY store_id
