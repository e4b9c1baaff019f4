WITH numbers AS (
    SELECT 'quantity_kg' AS column_name, quantity_kg::DECIMAL(20, 3) AS x FROM purchase_lines
    UNION ALL SELECT 'unit_price', unit_price FROM purchase_lines
), described AS (
    -- In thousandths, the quartiles and fences are exact in binary.
    SELECT *, (x * 1000)::BIGINT AS milli,
           quantile_cont(milli, [0.25, 0.75]) OVER (PARTITION BY column_name) AS q
    FROM numbers
)
SELECT column_name, (SELECT count(*) FROM purchase_lines) AS total_rows,
       round((sum(milli) // nullif(count(x), 0))::BIGINT * 0.001, 2)::DECIMAL(12, 2) AS mean_value,
       round(stddev_samp(x)::DECIMAL(30, 9), 2)::DECIMAL(12, 2) AS std_dev,
       min(x)::DECIMAL(11, 3) AS min_value,
       round(quantile_cont(milli, 0.05) / 1000, 5) AS p05,
       round(quantile_cont(milli, 0.25) / 1000, 5) AS q1,
       round(quantile_cont(milli, 0.50) / 1000, 5) AS p50,
       round(quantile_cont(milli, 0.75) / 1000, 5) AS q3,
       round(quantile_cont(milli, 0.95) / 1000, 5) AS p95,
       max(x)::DECIMAL(11, 3) AS max_value,
       count(*) FILTER (x = 0) AS zeros,
       round((100000 * zeros // nullif(count(d.column_name), 0)) * 0.001, 2)::DECIMAL(5, 2) AS zeros_pct,
       count(*) FILTER (x < 0) AS negatives,
       round((100000 * negatives // nullif(count(d.column_name), 0)) * 0.001, 2)::DECIMAL(5, 2)
           AS negatives_pct,
       count(*) FILTER (milli NOT BETWEEN 2.5 * q[1] - 1.5 * q[2] AND 2.5 * q[2] - 1.5 * q[1]) AS outliers
FROM (VALUES ('quantity_kg'), ('unit_price')) c(column_name)
LEFT JOIN described d USING (column_name)
GROUP BY c.column_name
