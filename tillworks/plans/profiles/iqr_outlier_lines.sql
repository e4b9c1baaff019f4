WITH numbers AS (
    SELECT 'quantity_kg' AS column_name, *, quantity_kg::DECIMAL(11, 3) AS observed FROM purchase_lines
    UNION ALL SELECT 'unit_price', *, unit_price FROM purchase_lines
), fenced AS (
    -- In thousandths, the quartiles and fences are exact in binary.
    SELECT *, (observed * 1000)::BIGINT AS milli,
           quantile_cont(milli, [0.25, 0.75]) OVER (PARTITION BY column_name) AS q,
           2.5 * q[1] - 1.5 * q[2] AS low, 2.5 * q[2] - 1.5 * q[1] AS high
    FROM numbers
)
SELECT column_name, purchase_id, store_id, product_code, observed,
       if(milli < low, 'low', 'high') AS side, if(milli < low, low, high) / 1000 AS fence
FROM fenced
WHERE milli NOT BETWEEN low AND high
