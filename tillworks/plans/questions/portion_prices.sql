SELECT store_id, product_code, product_name AS label, 250 AS portion_grams,
       round(price_per_kg * 0.25, 2)::DECIMAL(38, 2) AS portion_price
FROM products
