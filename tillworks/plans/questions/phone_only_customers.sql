SELECT doc_id, last_name, phone FROM customer_docs WHERE phone IS NOT NULL AND email IS NULL
