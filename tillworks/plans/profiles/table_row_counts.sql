WITH sizes(table_name, row_count) AS (
    VALUES ('streets', (SELECT count(*) FROM streets)),
           ('addresses', (SELECT count(*) FROM addresses)),
           ('stores', (SELECT count(*) FROM stores)),
           ('products', (SELECT count(*) FROM products)),
           ('product_subtypes', (SELECT count(*) FROM product_subtypes)),
           ('recipe_lines', (SELECT count(*) FROM recipe_lines)),
           ('store_customers', (SELECT count(*) FROM store_customers)),
           ('purchases', (SELECT count(*) FROM purchases)),
           ('purchase_lines', (SELECT count(*) FROM purchase_lines)),
           ('customer_docs', (SELECT count(*) FROM customer_docs)),
           ('product_docs', (SELECT count(*) FROM product_docs))
)
SELECT *, row_number() OVER (ORDER BY row_count DESC, table_name)::INT AS place FROM sizes
