WITH tickets AS (
    SELECT c.store_id, count(DISTINCT purchase_id) AS purchase_count,
           round(((sum(quantity_kg::DECIMAL(19, 3) * unit_price) * 100000)::HUGEINT
                  // (100 * purchase_count))::DECIMAL(34, 0) * 0.001, 2) AS average_ticket
    FROM (SELECT DISTINCT * FROM purchase_lines)
    JOIN (SELECT DISTINCT * FROM purchases) USING (purchase_id)
    JOIN store_customers c USING (customer_id)
    WHERE quantity_kg IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY c.store_id
)
SELECT *, row_number() OVER (ORDER BY average_ticket, store_id) AS place FROM tickets
