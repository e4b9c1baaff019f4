-- In CSV, empty text and null are the same.
WITH lines AS (
    SELECT DISTINCT * REPLACE (nullif(store_id, '') AS store_id, nullif(product_code, '') AS product_code)
    FROM purchase_lines
), named AS (
    SELECT * FROM products WHERE product_name <> ''
), reach AS (
    SELECT product_name AS label, count(*) AS figure
    FROM named SEMI JOIN lines USING (store_id, product_code)
    GROUP BY product_name
    QUALIFY figure = max(figure) OVER ()
), ticket AS (
    SELECT c.store_id AS label,
           round(((sum(quantity_kg::DECIMAL(19, 3) * unit_price) * 100000)::HUGEINT
                  // (100 * count(DISTINCT purchase_id)))::DECIMAL(34, 0) * 0.001, 2) AS figure
    FROM lines
    JOIN (SELECT DISTINCT * FROM purchases) USING (purchase_id)
    JOIN store_customers c USING (customer_id)
    WHERE quantity_kg IS NOT NULL AND unit_price IS NOT NULL AND c.store_id <> ''
    GROUP BY c.store_id
    ORDER BY figure, label
    LIMIT 15
), volume AS (
    SELECT product_name AS label, sum(quantity_kg) AS figure
    FROM lines JOIN named USING (store_id, product_code)
    WHERE quantity_kg IS NOT NULL
    GROUP BY product_name
    ORDER BY figure DESC, label
    LIMIT 10
), season AS (
    SELECT strftime(purchased_at, '%m') AS label, count(DISTINCT purchase_id) AS figure
    FROM purchases
    WHERE purchased_at IS NOT NULL
    GROUP BY ALL
)
SELECT 'reach' AS report, label, figure::DECIMAL(38, 3) AS figure FROM reach
UNION ALL SELECT 'ticket', label, figure::DECIMAL(38, 3) FROM ticket
UNION ALL SELECT 'volume', label, figure::DECIMAL(38, 3) FROM volume
UNION ALL SELECT 'season', label, figure::DECIMAL(38, 3) FROM season
