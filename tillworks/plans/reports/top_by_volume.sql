SELECT product_name, sum(quantity_kg) AS total_kg,
       row_number() OVER (ORDER BY sum(quantity_kg) DESC, product_name)::INT AS place
FROM (SELECT DISTINCT * FROM purchase_lines) JOIN products USING (store_id, product_code)
WHERE quantity_kg IS NOT NULL
GROUP BY product_name
QUALIFY place <= 10
