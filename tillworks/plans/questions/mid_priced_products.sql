SELECT * FROM products WHERE kind IN ('S', 'R') AND price_per_kg >= 3000 AND price_per_kg < 6000
