WITH good_streets AS (
    SELECT * FROM streets
    QUALIFY count(*) OVER (PARTITION BY district_id, street_name) = 1 AND district_name IS NOT NULL
), good_addresses AS (
    SELECT * FROM addresses SEMI JOIN good_streets USING (street_id) WHERE door_number > 0
), good_stores AS (
    SELECT * FROM (
        SELECT * FROM stores
        QUALIFY count(*) OVER (PARTITION BY address_id) = 1 AND count(*) OVER (PARTITION BY email) = 1
    ) SEMI JOIN good_addresses USING (address_id)
    WHERE phone IS NOT NULL AND opened_on <= DATE '2026-06-09'
), good_recipe_lines AS (
    SELECT * FROM recipe_lines QUALIFY count(*) OVER (PARTITION BY filling_id) <= 6 AND quantity_kg > 0
), good_products AS (
    SELECT * FROM products SEMI JOIN good_stores USING (store_id)
    WHERE price_per_kg > 0 AND kind IN ('S', 'R')
), good_subtypes AS (
    SELECT * FROM product_subtypes SEMI JOIN good_products USING (store_id, product_code)
    WHERE subtype <> 'R' OR (filling_id IN (SELECT filling_id FROM good_recipe_lines) AND avg_daily_kg >= 0)
), counts(table_name, rows_read, rows_loaded) AS (
    SELECT 'streets', count(*), (SELECT count(*) FROM good_streets) FROM streets
    UNION ALL SELECT 'addresses', count(*), (SELECT count(*) FROM good_addresses) FROM addresses
    UNION ALL SELECT 'stores', count(*), (SELECT count(*) FROM good_stores) FROM stores
    UNION ALL SELECT 'recipe_lines', count(*), (SELECT count(*) FROM good_recipe_lines) FROM recipe_lines
    UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM good_products) FROM products
    UNION ALL SELECT 'product_subtypes', count(*), (SELECT count(*) FROM good_subtypes) FROM product_subtypes
)
SELECT *, rows_read - rows_loaded AS rows_quarantined FROM counts
