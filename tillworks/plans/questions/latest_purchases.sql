SELECT *, row_number() OVER (ORDER BY received_at DESC, purchase_id DESC)::INT AS place
FROM (SELECT DISTINCT * FROM purchases)
QUALIFY place <= 12
