SELECT 'customers_per_store' AS rule_name, store_id AS group_key, count(*) AS members
FROM store_customers GROUP BY store_id HAVING members > 1000
UNION ALL
SELECT 'ingredients_per_filling', filling_id::VARCHAR, count(*) AS members
FROM recipe_lines GROUP BY filling_id HAVING members > 6
