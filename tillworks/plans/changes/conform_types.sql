WITH customers AS (
    SELECT *, if(birth_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND birth_date >= '0001',
                 try_cast(birth_date AS DATE), NULL) AS born
    FROM customer_docs
), priced AS (
    SELECT *, try_cast(round(try_cast(price_per_kg::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS price
    FROM product_docs
)
SELECT 'customer_docs' AS source_table, doc_id, NULL::DECIMAL(10, 2) AS price_per_kg, born AS birth_date,
       [name FOR name IN [
           if(c.birth_date IS NOT NULL AND born IS NULL, 'birth_date', NULL),
           if(length(document_no) > 20, 'document_no', NULL),
           if(length(email) > 150, 'email', NULL),
           if(length(favorite_code) > 20, 'favorite_code', NULL),
           if(length(first_name) > 80, 'first_name', NULL),
           if(length(last_name) > 80, 'last_name', NULL),
           if(length(phone) > 30, 'phone', NULL),
           if(length(store_id) > 20, 'store_id', NULL)
       ] IF name IS NOT NULL] AS bad_fields
FROM customers c
UNION ALL
SELECT 'product_docs', doc_id, price, NULL,
       [name FOR name IN [
           if(length(kind) > 1, 'kind', NULL),
           if(price_per_kg IS NOT NULL AND price IS NULL, 'price_per_kg', NULL),
           if(length(product_code) > 20, 'product_code', NULL),
           if(length(product_name) > 100, 'product_name', NULL),
           if(length(store_id) > 20, 'store_id', NULL)
       ] IF name IS NOT NULL]
FROM priced
