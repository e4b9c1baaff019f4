WITH monthly AS (
    SELECT l.store_id, strftime(p.purchased_at, '%Y-%m') AS sale_month,
           sum(l.quantity_kg::DECIMAL(19, 3) * l.unit_price) AS revenue
    FROM (SELECT DISTINCT * FROM purchase_lines) l
    JOIN (SELECT DISTINCT * FROM purchases) p USING (purchase_id)
    JOIN store_customers c USING (customer_id)
    JOIN stores s ON s.store_id = c.store_id
    JOIN addresses a ON a.address_id = s.address_id
    JOIN streets USING (street_id)
    WHERE district_name = 'Belmora'
      AND p.purchased_at BETWEEN TIMESTAMP '2025-05-01' AND TIMESTAMP '2026-06-01'
      AND l.quantity_kg IS NOT NULL AND l.unit_price IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY sale_month) AS previous_revenue FROM monthly
)
-- Whole-number division cuts the percentage off at three places, so that it is rounded only once.
SELECT *, revenue - previous_revenue AS net_growth,
       round(((net_growth * 100000)::HUGEINT * 100000
              // nullif((previous_revenue * 100000)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS growth_pct
FROM compared
WHERE previous_revenue IS NOT NULL
