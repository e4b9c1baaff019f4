SELECT doc_id, first_name, last_name, address.district_name
FROM customer_docs
WHERE doc_id = (SELECT min(doc_id) FROM customer_docs WHERE document_no = '0000000101')
