SELECT store_id, product_code, price_per_kg,
       if(price_per_kg IS NULL, NULL,
          dense_rank() OVER (PARTITION BY store_id ORDER BY price_per_kg DESC NULLS LAST))::INT AS place
FROM products
