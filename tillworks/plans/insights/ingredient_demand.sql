SELECT ingredient_id, strftime(purchased_at, '%Y-%m') AS sale_month,
       sum(l.quantity_kg::DECIMAL(19, 3) * r.quantity_kg) AS used_kg, count(DISTINCT store_id) AS store_count
FROM (SELECT DISTINCT * FROM purchase_lines) l
JOIN (SELECT DISTINCT * FROM purchases) USING (purchase_id)
JOIN product_subtypes USING (store_id, product_code)
JOIN recipe_lines r USING (filling_id)
WHERE subtype = 'R' AND l.quantity_kg IS NOT NULL AND purchased_at IS NOT NULL
GROUP BY ALL
