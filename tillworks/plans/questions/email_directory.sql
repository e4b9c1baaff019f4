SELECT 'stores' AS table_name, store_id AS holder, email FROM stores WHERE email IS NOT NULL
UNION ALL SELECT 'store_customers', customer_id::VARCHAR, email FROM store_customers WHERE email IS NOT NULL
UNION ALL SELECT 'customer_docs', doc_id::VARCHAR, email FROM customer_docs WHERE email IS NOT NULL
