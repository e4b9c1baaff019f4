SELECT * REPLACE (
    if(doc_id = min(doc_id) FILTER (document_no = '0000000202') OVER (),
       {'street_name': address.street_name, 'door_number': address.door_number,
        'district_name': 'Orvesán', 'postal_code': address.postal_code},
       address) AS address)
FROM customer_docs
