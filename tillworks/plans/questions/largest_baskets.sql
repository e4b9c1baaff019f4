SELECT purchase_id, count(*) AS line_count
FROM (SELECT DISTINCT * FROM purchase_lines)
GROUP BY purchase_id
QUALIFY line_count = max(line_count) OVER ()
