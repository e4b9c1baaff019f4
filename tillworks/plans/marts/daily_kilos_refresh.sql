WITH periods AS (
    SELECT store_id, product_code, greatest(opened_on, DATE '2026-06-09' - 730) AS period_start,
           (DATE '2026-06-09' - period_start + 1)::INT AS period_days, avg_daily_kg
    FROM product_subtypes JOIN stores USING (store_id)
    WHERE subtype = 'R' AND opened_on <= DATE '2026-06-09'
), sales AS (
    SELECT store_id, product_code, quantity_kg, purchased_at::DATE AS sold_on
    FROM (SELECT DISTINCT * FROM purchase_lines) JOIN (SELECT DISTINCT * FROM purchases) USING (purchase_id)
)
SELECT store_id, product_code, period_start, period_days,
       coalesce(sum(quantity_kg) FILTER (sold_on BETWEEN period_start AND DATE '2026-06-09'), 0) AS sold_kg,
       avg_daily_kg AS declared_kg,
       round(((sold_kg * 1000)::HUGEINT // period_days)::DECIMAL(34, 0) * 0.001, 2) AS measured_kg
FROM periods LEFT JOIN sales USING (store_id, product_code)
GROUP BY store_id, product_code, period_start, period_days, avg_daily_kg
