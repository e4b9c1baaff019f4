SELECT customer_id, purchase_id, purchased_at
FROM purchases
WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY purchased_at, purchase_id) = 1
