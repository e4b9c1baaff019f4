SELECT customer_id, nullif(store_id, '') AS store_id, address_id, nullif(first_name, '') AS first_name,
       nullif(last_name, '') AS last_name, nullif(document_no, '') AS document_no, birth_date,
       nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(favorite_code, '') AS favorite_code
FROM store_customers
