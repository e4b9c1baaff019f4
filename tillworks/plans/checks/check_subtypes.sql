SELECT store_id, product_code, kind, if(count(subtype) = 0, 'neither', 'both') AS problem
FROM products
LEFT JOIN (SELECT * FROM product_subtypes WHERE subtype IN ('S', 'R')) USING (store_id, product_code)
GROUP BY store_id, product_code, kind
HAVING count(DISTINCT subtype) <> 1
