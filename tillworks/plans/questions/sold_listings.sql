SELECT DISTINCT store_id, product_code FROM purchase_lines
