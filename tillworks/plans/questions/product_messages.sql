SELECT 'product:' || store_id || ':' || product_code AS entry_key,
       '{' || concat_ws(',', '"product_name":' || to_json(product_name), '"kind":' || to_json(kind),
                        '"price_per_kg":' || price_per_kg) || '}' AS message
FROM products
