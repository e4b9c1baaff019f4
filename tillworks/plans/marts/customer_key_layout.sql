SELECT store_id, count(DISTINCT c.customer_id) AS customers, count(DISTINCT p.customer_id) AS buyers,
       count(DISTINCT purchase_id) AS purchase_count, max(purchased_at) AS last_purchased_at
FROM store_customers c LEFT JOIN purchases p USING (customer_id)
GROUP BY store_id
