SELECT DISTINCT l.*, price_per_kg
FROM purchase_lines l JOIN products USING (store_id, product_code)
WHERE unit_price < price_per_kg
