SELECT store_id, product_code, price_per_kg,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_lines) WHERE unit_price < price_per_kg)
           AS cheaper_lines
FROM products
