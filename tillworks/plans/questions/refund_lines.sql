SELECT DISTINCT * FROM purchase_lines WHERE sign(quantity_kg) * sign(unit_price) < 0
