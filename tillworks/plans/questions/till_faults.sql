SELECT store_id, count(*) FILTER (quantity_kg IS NULL) AS missing, count(*) FILTER (quantity_kg = 0) AS zeros,
       count(*) FILTER (quantity_kg < 0) AS negatives
FROM purchase_lines
GROUP BY store_id
