WITH contents AS (
    SELECT DISTINCT purchase_id, product_name FROM purchase_lines JOIN products USING (store_id, product_code)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets,
           (SELECT count(DISTINCT purchase_id) FROM contents) AS total
    FROM contents
)
SELECT a.product_name AS name_a, b.product_name AS name_b, count(*) AS together, a.baskets AS baskets_a,
       b.baskets AS baskets_b, count(*) * a.total / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.purchase_id = b.purchase_id AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.baskets, b.baskets, a.total
HAVING together >= 2 AND together * 1000 >= a.total
