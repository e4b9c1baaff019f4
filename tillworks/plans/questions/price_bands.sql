SELECT store_id, product_code, coalesce(kind, 'unknown') AS kind,
       CASE WHEN price_per_kg >= 6000 THEN 'premium'
            WHEN price_per_kg >= 3000 THEN 'regular'
            WHEN price_per_kg > 0 THEN 'budget' END AS price_band
FROM products
