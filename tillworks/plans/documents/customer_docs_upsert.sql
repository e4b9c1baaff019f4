WITH sources AS (
    SELECT customer_id, store_id, first_name, last_name, document_no, email,
           {'street_name': street_name, 'door_number': door_number, 'district_name': district_name,
            'postal_code': postal_code} AS address
    FROM store_customers LEFT JOIN addresses USING (address_id) LEFT JOIN streets USING (street_id)
    WHERE document_no IS NOT NULL
    QUALIFY customer_id = max(customer_id) OVER (PARTITION BY store_id, document_no)
), docs AS (
    SELECT *, doc_id = min(doc_id) OVER (PARTITION BY store_id, document_no) AS is_first FROM customer_docs
)
SELECT d.* EXCLUDE (is_first) REPLACE (if(customer_id IS NULL, d.address, s.address) AS address),
       if(customer_id IS NULL, 'kept', 'updated') AS outcome
FROM docs d LEFT JOIN sources s ON is_first AND s.store_id = d.store_id AND s.document_no = d.document_no
UNION ALL BY NAME
SELECT (SELECT coalesce(max(d.doc_id), 0) FROM docs d) + row_number() OVER (ORDER BY customer_id) AS doc_id,
       * EXCLUDE (customer_id), 'inserted' AS outcome
FROM sources ANTI JOIN docs USING (store_id, document_no)
