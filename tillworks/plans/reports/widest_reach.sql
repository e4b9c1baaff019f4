SELECT product_name, count(*) AS listings, count(DISTINCT store_id) AS store_count
FROM products SEMI JOIN purchase_lines USING (store_id, product_code)
GROUP BY product_name
QUALIFY listings = max(listings) OVER ()
