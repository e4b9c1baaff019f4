SELECT DISTINCT purchase_id, store_id, purchased_at, opened_on
FROM purchases JOIN store_customers USING (customer_id) JOIN stores USING (store_id)
WHERE purchased_at < opened_on::TIMESTAMP
