SELECT store_id, product_code, price_per_kg, (price_per_kg + 500)::DECIMAL(11, 2) AS raised_price,
       round((5000000000 // nullif((price_per_kg * 100)::BIGINT, 0)) * 0.001, 2)::DECIMAL(38, 2) AS rise_pct
FROM products
