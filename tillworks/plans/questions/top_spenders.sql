WITH spending AS (
    SELECT customer_id, count(DISTINCT purchase_id) AS purchase_count,
           sum(quantity_kg::DECIMAL(19, 3) * unit_price) AS spend
    FROM (SELECT DISTINCT * FROM purchase_lines) JOIN (SELECT DISTINCT * FROM purchases) USING (purchase_id)
    WHERE quantity_kg IS NOT NULL AND unit_price IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, row_number() OVER (ORDER BY spend DESC, customer_id)::INT AS place FROM spending QUALIFY place <= 15
