WITH seats AS (
    SELECT doc_id, store_id,
           (SELECT count(*) FROM store_customers c WHERE c.store_id = d.store_id)
               + row_number() OVER (PARTITION BY store_id ORDER BY doc_id) AS seat_no
    FROM customer_docs d ANTI JOIN store_customers USING (store_id, document_no)
    WHERE store_id IS NOT NULL
)
SELECT *, seat_no <= 1000 AS admitted FROM seats
