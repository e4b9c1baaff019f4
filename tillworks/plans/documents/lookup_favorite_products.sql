SELECT c.doc_id, favorite_code,
       coalesce(list({'doc_id': p.doc_id, 'product_name': product_name, 'kind': kind} ORDER BY p.doc_id)
                    FILTER (p.doc_id IS NOT NULL), []) AS favorites
FROM customer_docs c LEFT JOIN product_docs p ON p.store_id = c.store_id AND product_code = favorite_code
GROUP BY c.doc_id, favorite_code
