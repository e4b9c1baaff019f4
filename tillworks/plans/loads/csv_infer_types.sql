WITH cells AS (
    SELECT 'store_customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM store_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'purchase_lines', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchase_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), headers AS (
    SELECT 'store_customers' AS table_name, column_name FROM (DESCRIBE store_customers)
    UNION ALL SELECT 'products', column_name FROM (DESCRIBE products)
    UNION ALL SELECT 'purchase_lines', column_name FROM (DESCRIBE purchase_lines)
)
SELECT table_name, column_name,
       CASE WHEN bool_and(filled SIMILAR TO '-?[0-9]+') THEN 'integer'
            WHEN bool_and(filled SIMILAR TO '-?[0-9]+(\.[0-9]+)?') THEN 'decimal'
            WHEN bool_and(filled SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND count(try_cast(filled AS DATE)) = count(filled) THEN 'date'
            ELSE 'text' END AS inferred_type,
       count(c.column_name) AS total_rows, total_rows - count(filled) AS empty_fields
FROM headers h LEFT JOIN (SELECT *, nullif(cell, '') AS filled FROM cells) c USING (table_name, column_name)
GROUP BY h.table_name, h.column_name
