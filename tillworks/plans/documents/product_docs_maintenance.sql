WITH inserted AS (
    SELECT * FROM product_docs
    UNION ALL
    SELECT coalesce(max(doc_id), 0) + 1, 'ST-0000001', 'D-01', 'Torcuvelli', 3000, 'S', NULL FROM product_docs
), updated AS (
    SELECT * REPLACE (
        if(kind = 'R', coalesce(price_per_kg, 0) + 500, price_per_kg) AS price_per_kg,
        if(filling.filling_name = 'Brasalino',
           {'filling_name': filling.filling_name,
            'ingredients': list_append(filling.ingredients,
                                       {'ingredient_name': 'Pimarel', 'quantity_kg': 0.05})},
           filling) AS filling)
    FROM inserted
)
SELECT * FROM updated WHERE (price_per_kg < 3000) IS NOT TRUE
