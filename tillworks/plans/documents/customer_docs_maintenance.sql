WITH inserted AS (
    SELECT * FROM customer_docs
    UNION ALL BY NAME
    SELECT coalesce(max(doc_id), 0) + 1 AS doc_id, 'ST-0000001' AS store_id, 'Tavelo' AS first_name,
           'Urquenal' AS last_name
    FROM customer_docs
), updated AS (
    SELECT * REPLACE (
        if(doc_id = min(doc_id) FILTER (document_no = '0000000101') OVER (), 'F-02', favorite_code)
            AS favorite_code,
        if(doc_id = min(doc_id) FILTER (document_no = '0000000202') OVER (),
           {'street_name': address.street_name, 'door_number': address.door_number,
            'district_name': 'Orvesán', 'postal_code': address.postal_code},
           address) AS address)
    FROM inserted
    QUALIFY doc_id IS DISTINCT FROM
        min(doc_id) FILTER (first_name = 'Tavelo' AND last_name = 'Urquenal') OVER ()
), cheap AS (
    SELECT DISTINCT store_id, product_code FROM product_docs
    WHERE if(kind = 'R', coalesce(price_per_kg, 0) + 500, price_per_kg) < 3000
)
SELECT c.* REPLACE (if(product_code IS NULL, favorite_code, NULL) AS favorite_code)
FROM updated c LEFT JOIN cheap p ON p.store_id = c.store_id AND product_code = favorite_code
