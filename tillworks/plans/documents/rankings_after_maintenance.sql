WITH judged AS (
    SELECT *, (if(kind = 'R', coalesce(price_per_kg, 0) + 500, price_per_kg) < 3000) IS TRUE AS withdrawn
    FROM product_docs
), pairs AS (
    SELECT p.product_name, p.kind, p.filling.filling_name
    FROM customer_docs c
    ANTI JOIN (SELECT * FROM judged WHERE withdrawn) w
        ON w.store_id = c.store_id AND w.product_code = favorite_code
    JOIN judged p ON p.product_code = favorite_code AND NOT p.withdrawn
), counted AS (
    SELECT 'product' AS ranking, product_name AS label, count(*) AS pair_count FROM pairs GROUP BY ALL
    UNION ALL
    SELECT 'filling', filling_name, count(*) FROM pairs WHERE kind = 'R' GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY ranking ORDER BY pair_count DESC)::INT AS place FROM counted
