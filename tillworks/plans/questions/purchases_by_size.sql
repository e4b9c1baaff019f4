SELECT purchase_id, count(*) AS line_count, row_number() OVER (ORDER BY count(*) DESC, purchase_id) AS place
FROM (SELECT DISTINCT * FROM purchase_lines)
GROUP BY purchase_id
