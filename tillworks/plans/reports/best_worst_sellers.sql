WITH totals AS (
    SELECT store_id, product_name, coalesce(sum(quantity_kg), 0) AS total_kg
    FROM products
    LEFT JOIN (SELECT DISTINCT * FROM purchase_lines) USING (store_id, product_code)
    GROUP BY ALL
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY store_id ORDER BY total_kg DESC) AS best,
           dense_rank() OVER (PARTITION BY store_id ORDER BY total_kg) AS worst
    FROM totals
)
SELECT store_id, product_name, total_kg,
       if(best <= 3, best, NULL)::INT AS best_rank, if(worst <= 3, worst, NULL)::INT AS worst_rank
FROM ranked
WHERE least(best, worst) <= 3
