SELECT doc_id, (generate_subscripts(filling.ingredients, 1) - 1)::INT AS element_no, filling.filling_name,
       unnest(filling.ingredients).ingredient_name AS ingredient_name,
       unnest(filling.ingredients).quantity_kg AS quantity_kg
FROM product_docs
