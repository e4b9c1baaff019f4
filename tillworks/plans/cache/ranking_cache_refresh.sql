WITH kilos AS (
    SELECT store_id, product_code, sum(quantity_kg) AS kg
    FROM (SELECT DISTINCT * FROM purchase_lines)
    WHERE product_code IS NOT NULL AND quantity_kg IS NOT NULL
    GROUP BY ALL
)
SELECT 'ranking:' || store_id AS entry_key,
       list(product_code ORDER BY kg DESC, product_code)[1:3] AS top_codes, 300 AS ttl_seconds
FROM kilos
GROUP BY store_id
