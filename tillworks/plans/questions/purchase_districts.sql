SELECT DISTINCT purchase_id, customer_id, store_id, district_name AS store_district
FROM purchases
JOIN store_customers USING (customer_id)
JOIN stores s USING (store_id)
JOIN addresses a ON a.address_id = s.address_id
JOIN streets USING (street_id)
WHERE district_name IS NOT NULL
