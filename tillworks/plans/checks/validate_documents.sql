WITH verdicts AS (
    SELECT 'customer_docs' AS collection, doc_id, MAP {
        'store_id missing': store_id IS NULL,
        'first_name missing': first_name IS NULL,
        'last_name missing': last_name IS NULL,
        'document_no missing': document_no IS NULL,
        'email missing': email IS NULL,
        'address missing': address IS NULL,
        'address.street_name missing': address IS NOT NULL AND address.street_name IS NULL,
        'address.door_number missing': address IS NOT NULL AND address.door_number IS NULL,
        'address.district_name missing': address IS NOT NULL AND address.district_name IS NULL,
        'address.postal_code missing': address IS NOT NULL AND address.postal_code IS NULL,
        'birth_date invalid': NOT regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') OR birth_date LIKE '0000%'
            OR (birth_date IS NOT NULL AND try_cast(birth_date AS DATE) IS NULL),
        'store_id unknown': store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores),
        'favorite_code unknown': store_id IS NOT NULL AND favorite_code IS NOT NULL AND NOT EXISTS (
            FROM product_docs WHERE product_docs.store_id = customer_docs.store_id AND product_code = favorite_code),
        'document_no repeated': count(document_no) OVER (PARTITION BY document_no) > 1
    } AS checks
    FROM customer_docs
    UNION ALL
    SELECT 'product_docs', doc_id, MAP {
        'store_id missing': store_id IS NULL,
        'product_code missing': product_code IS NULL,
        'product_name missing': product_name IS NULL,
        'price_per_kg missing': price_per_kg IS NULL,
        'kind missing': kind IS NULL,
        'filling missing': filling IS NULL AND kind = 'R',
        'filling.filling_name missing': filling IS NOT NULL AND filling.filling_name IS NULL,
        'filling.ingredients missing': filling IS NOT NULL AND filling.ingredients IS NULL,
        'filling.ingredients.ingredient_name missing': list_bool_or([i.ingredient_name IS NULL FOR i IN filling.ingredients]),
        'filling.ingredients.quantity_kg missing': list_bool_or([i.quantity_kg IS NULL FOR i IN filling.ingredients]),
        'kind invalid': kind NOT IN ('S', 'R'),
        'filling invalid': filling IS NOT NULL AND kind = 'S',
        'filling.ingredients invalid': len(filling.ingredients) NOT BETWEEN 1 AND 6,
        'store_id unknown': store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores),
        'product_code repeated': store_id IS NOT NULL AND count(product_code) OVER (PARTITION BY store_id, product_code) > 1
    }
    FROM product_docs
)
SELECT collection, doc_id, split_part(verdict.key, ' ', 1) AS field_path, split_part(verdict.key, ' ', 2) AS problem
FROM (SELECT collection, doc_id, unnest(map_entries(checks)) AS verdict FROM verdicts)
WHERE verdict.value
