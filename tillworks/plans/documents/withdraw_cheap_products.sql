SELECT * FROM product_docs WHERE (price_per_kg < 3000) IS NOT TRUE
