WITH counted AS (
    SELECT unnest(['purchase_id', 'store_id', 'product_code', 'quantity_kg', 'unit_price']) AS column_name,
           count(*) AS total_rows,
           unnest([count(purchase_id), count(store_id), count(product_code), count(quantity_kg),
                   count(unit_price)]) AS filled_rows,
           unnest([count(DISTINCT purchase_id), count(DISTINCT store_id), count(DISTINCT product_code),
                   count(DISTINCT quantity_kg), count(DISTINCT unit_price)]) AS distinct_values
    FROM purchase_lines
)
SELECT column_name, total_rows, filled_rows,
       round((100000 * filled_rows // nullif(total_rows, 0)) * 0.001, 2)::DECIMAL(5, 2) AS filled_pct,
       distinct_values
FROM counted
