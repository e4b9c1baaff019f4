SELECT product_name, first(kind ORDER BY p.doc_id) AS kind,
       first(product_code ORDER BY p.doc_id) AS product_code, count(*) AS pair_count,
       dense_rank() OVER (ORDER BY count(*) DESC)::INT AS place
FROM customer_docs JOIN product_docs p ON p.product_code = favorite_code
GROUP BY product_name
