WITH owners AS (
    SELECT address_id,
           (SELECT count(*) FROM stores s WHERE s.address_id = a.address_id) AS store_count,
           (SELECT count(*) FROM store_customers c WHERE c.address_id = a.address_id) AS customer_count
    FROM addresses a
)
SELECT * FROM owners WHERE store_count + customer_count > 1
