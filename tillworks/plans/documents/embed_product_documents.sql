WITH recipes AS (
    SELECT filling_id,
           {'filling_name': first(filling_name ORDER BY ingredient_id),
            'ingredients': list({'ingredient_name': ingredient_name, 'quantity_kg': quantity_kg}
                                ORDER BY ingredient_id)} AS recipe
    FROM recipe_lines
    GROUP BY filling_id
)
SELECT p.*, if(kind = 'R', recipe, NULL) AS filling
FROM products p
LEFT JOIN (SELECT * FROM product_subtypes WHERE subtype = 'R') USING (store_id, product_code)
LEFT JOIN recipes USING (filling_id)
