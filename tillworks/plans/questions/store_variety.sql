SELECT store_id, count(DISTINCT purchase_id) AS purchases, count(DISTINCT product_code) AS codes
FROM purchase_lines
GROUP BY store_id
