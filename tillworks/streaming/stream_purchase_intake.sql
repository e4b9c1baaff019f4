SELECT DISTINCT purchase_id, purchased_at, c.store_id,
       CASE WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN s.store_id IS NULL THEN 'no_store'
            WHEN purchased_at IS NULL THEN 'no_time'
            WHEN purchased_at >= TIMESTAMP '2026-06-10' THEN 'future'
            WHEN purchased_at < opened_on::TIMESTAMP THEN 'before_opening'
            ELSE 'accepted' END AS verdict
FROM purchases LEFT JOIN store_customers c USING (customer_id) LEFT JOIN stores s USING (store_id)
