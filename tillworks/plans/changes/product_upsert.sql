WITH fields AS (
    SELECT * FROM kv_commands w
    WHERE op = 'HSET' AND entry_key SIMILAR TO 'product:[^:]*:[^:]*'
      AND NOT EXISTS (FROM kv_commands d WHERE d.op = 'DEL' AND d.entry_key = w.entry_key AND d.seq > w.seq)
    QUALIFY row_number() OVER (PARTITION BY entry_key, field_name ORDER BY seq DESC) = 1
), cards AS (
    SELECT split_part(entry_key, ':', 2) AS store_id, split_part(entry_key, ':', 3) AS product_code,
           max(payload) FILTER (field_name = 'product_name') AS new_name,
           (max(payload) FILTER (field_name = 'price_per_kg'
                                 AND payload SIMILAR TO '[0-9]{1,8}(\.[0-9]{1,2})?'))::DECIMAL(10, 2) AS new_price,
           max(payload) FILTER (field_name = 'kind' AND payload IN ('S', 'R')) AS new_kind
    FROM fields
    GROUP BY ALL
)
SELECT store_id, product_code, coalesce(new_name, p.product_name) AS product_name,
       coalesce(new_price, p.price_per_kg) AS price_per_kg, coalesce(new_kind, p.kind) AS kind,
       CASE WHEN p.store_id IS NULL THEN 'inserted'
            WHEN coalesce(new_name, p.product_name) IS DISTINCT FROM p.product_name
              OR coalesce(new_price, p.price_per_kg) IS DISTINCT FROM p.price_per_kg
              OR coalesce(new_kind, p.kind) IS DISTINCT FROM p.kind THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM products p FULL JOIN cards USING (store_id, product_code)
WHERE p.store_id IS NOT NULL OR (new_name IS NOT NULL AND new_price IS NOT NULL AND new_kind IS NOT NULL)
