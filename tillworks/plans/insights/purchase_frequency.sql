WITH per_customer AS (
    SELECT count(DISTINCT purchase_id) AS purchase_count
    FROM store_customers LEFT JOIN purchases USING (customer_id)
    GROUP BY customer_id
)
SELECT purchase_count, count(*) AS customers,
       round((100000 * customers // (SELECT count(*) FROM store_customers)) * 0.001, 2)::DECIMAL(5, 2)
           AS share_pct
FROM per_customer
GROUP BY purchase_count
