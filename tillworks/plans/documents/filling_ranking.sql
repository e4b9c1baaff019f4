WITH counted AS (
    SELECT filling.filling_name, min(p.doc_id) AS doc_id, count(*) AS pair_count
    FROM customer_docs JOIN product_docs p ON product_code = favorite_code
    WHERE kind = 'R'
    GROUP BY ALL
)
SELECT filling_name, [i.ingredient_name FOR i IN filling.ingredients] AS ingredient_names, pair_count,
       dense_rank() OVER (ORDER BY pair_count DESC)::INT AS place
FROM counted JOIN product_docs USING (doc_id)
