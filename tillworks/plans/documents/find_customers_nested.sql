SELECT first_name, last_name, document_no
FROM customer_docs
WHERE store_id = 'ST-0000001' AND address.district_name = 'Quintalba'
