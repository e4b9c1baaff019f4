SELECT doc_id,
       {'ingredients': [if(i IS NULL, NULL, {'ingredient_name': i.ingredient_name})
                        FOR i IN d.filling.ingredients]} AS filling
FROM product_docs d
WHERE d.filling.filling_name = 'Brasalino'
