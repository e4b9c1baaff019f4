SELECT l.*, (quantity_kg::DECIMAL(19, 3) * unit_price)::DECIMAL(21, 5) AS amount, p.customer_id, purchased_at,
       strftime(purchased_at, '%Y-%m') AS sale_month, c.store_id AS customer_store_id,
       district_name AS store_district, product_name, kind
FROM (SELECT DISTINCT * FROM purchase_lines) l
LEFT JOIN products USING (store_id, product_code)
LEFT JOIN (SELECT DISTINCT * FROM purchases) p USING (purchase_id)
LEFT JOIN store_customers c USING (customer_id)
LEFT JOIN stores s ON s.store_id = c.store_id
LEFT JOIN addresses a ON a.address_id = s.address_id
LEFT JOIN streets USING (street_id)
