WITH categories AS (
    SELECT 'store_id' AS column_name, store_id AS category FROM purchase_lines
    UNION ALL SELECT 'product_code', product_code FROM purchase_lines
    UNION ALL SELECT 'purchase_id', purchase_id::VARCHAR FROM purchase_lines
), placed AS (
    SELECT column_name, category, count(*) AS n,
           least(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category NULLS LAST), 11)
               AS place
    FROM categories
    GROUP BY column_name, category
)
SELECT column_name, place::INT AS place, if(place = 11, 'Otros', min(category)) AS category,
       sum(n)::BIGINT AS frequency,
       round((100000 * frequency // (SELECT count(*) FROM purchase_lines)) * 0.001, 2)::DECIMAL(5, 2)
           AS share_pct
FROM placed
GROUP BY column_name, place
