SELECT store_id, product_code, product_name, sum(quantity_kg)::DECIMAL(20, 3) AS total_kg
FROM products LEFT JOIN (SELECT DISTINCT * FROM purchase_lines) USING (store_id, product_code)
GROUP BY ALL
