WITH kilos AS (
    SELECT customer_id, store_id, product_code AS favorite_code, sum(quantity_kg) AS kg,
           max(sum(quantity_kg)) OVER (PARTITION BY customer_id) AS top_kg
    FROM (SELECT DISTINCT * FROM purchase_lines) JOIN (SELECT DISTINCT * FROM purchases) USING (purchase_id)
    WHERE product_code IS NOT NULL AND quantity_kg > 0
    GROUP BY customer_id, store_id, product_code
)
SELECT store_id, count(favorite_code) AS with_favorite, count(kg) AS bought_favorite,
       count(*) FILTER (kg = top_kg) AS favorite_on_top
FROM store_customers LEFT JOIN kilos USING (customer_id, store_id, favorite_code)
GROUP BY store_id
