SELECT doc_id,
       (SELECT coalesce(max(c.customer_id), 0) FROM store_customers c) + row_number() OVER (ORDER BY doc_id)
           AS customer_id
FROM customer_docs ANTI JOIN store_customers USING (store_id, document_no)
