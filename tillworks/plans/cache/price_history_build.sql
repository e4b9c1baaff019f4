WITH changes AS (
    SELECT DISTINCT seq, issued_at, split_part(entry_key, ':', 2) AS store_id, split_part(entry_key, ':', 3) AS product_code,
           CASE WHEN op = 'SET' AND regexp_full_match(payload, '[0-9]{1,8}(\.[0-9]{1,2})?')
                THEN try_cast(payload AS DECIMAL(10, 2)) END AS price_per_kg
    FROM kv_commands
    WHERE op IN ('SET', 'DEL') AND regexp_full_match(entry_key, 'price:[^:]*:[^:]*')
), turns AS (
    FROM changes
    QUALIFY price_per_kg IS DISTINCT FROM lag(price_per_kg) OVER (PARTITION BY store_id, product_code ORDER BY seq)
), periods AS (
    SELECT store_id, product_code, count(price_per_kg) OVER in_order AS version_no, price_per_kg,
           issued_at AS valid_from, lead(issued_at) OVER in_order AS valid_to
    FROM turns
    WINDOW in_order AS (PARTITION BY store_id, product_code ORDER BY seq)
    QUALIFY price_per_kg IS NOT NULL
), sales AS (
    FROM (SELECT DISTINCT * FROM purchase_lines) JOIN (SELECT DISTINCT * FROM purchases) USING (purchase_id)
)
SELECT periods.*, count(purchase_id) AS line_count, count(*) FILTER (unit_price <> price_per_kg) AS mispriced_lines
FROM periods
LEFT JOIN sales ON sales.store_id = periods.store_id AND sales.product_code = periods.product_code
    AND purchased_at >= valid_from AND purchased_at < coalesce(valid_to, TIMESTAMP 'infinity')
GROUP BY ALL
