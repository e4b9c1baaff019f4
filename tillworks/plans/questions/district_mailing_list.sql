SELECT doc_id, last_name,
       {'street_name': d.address.street_name, 'door_number': d.address.door_number,
        'postal_code': d.address.postal_code} AS address
FROM customer_docs d
WHERE d.address.district_name = 'Quintalba'
