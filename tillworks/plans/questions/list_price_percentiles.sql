WITH quantiles AS (
    SELECT quantile_cont(price_per_kg::DOUBLE, [0.05, 0.25, 0.5, 0.75, 0.95]) AS q FROM products
)
SELECT round(q[1], 4) AS p05, round(q[2], 4) AS q1, round(q[3], 4) AS p50, round(q[4], 4) AS q3,
       round(q[5], 4) AS p95
FROM quantiles
WHERE q IS NOT NULL
