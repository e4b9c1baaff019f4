SELECT * REPLACE (
    if(filling.filling_name = 'Brasalino',
       {'filling_name': filling.filling_name,
        'ingredients': list_append(filling.ingredients, {'ingredient_name': 'Pimarel', 'quantity_kg': 0.05})},
       filling) AS filling)
FROM product_docs
