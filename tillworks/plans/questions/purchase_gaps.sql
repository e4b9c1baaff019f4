SELECT customer_id, purchase_id, purchased_at, lag(purchase_id) OVER by_buyer AS previous_purchase_id,
       (purchased_at::DATE - lag(purchased_at::DATE) OVER by_buyer)::INT AS gap_days
FROM (SELECT DISTINCT * FROM purchases)
WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
WINDOW by_buyer AS (PARTITION BY customer_id ORDER BY purchased_at, purchase_id)
