SELECT store_id, count(customer_id) AS customers, dense_rank() OVER (ORDER BY count(customer_id) DESC)::INT AS place
FROM stores LEFT JOIN store_customers USING (store_id)
GROUP BY store_id
