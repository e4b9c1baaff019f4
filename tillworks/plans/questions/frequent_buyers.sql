SELECT customer_id, count(DISTINCT purchase_id) AS purchase_count
FROM purchases
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING purchase_count >= 10
