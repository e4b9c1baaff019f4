WITH keys(rule_name, parts) AS (
    SELECT 'street_name', [district_id::VARCHAR, street_name] FROM streets
    UNION ALL SELECT 'store_address', [address_id::VARCHAR] FROM stores
    UNION ALL SELECT 'store_email', [email] FROM stores
    UNION ALL SELECT 'customer_address', [address_id::VARCHAR] FROM store_customers
    UNION ALL SELECT 'customer_document', [store_id, document_no] FROM store_customers
              WHERE document_no IS NOT NULL
    UNION ALL SELECT 'purchase', [purchase_id::VARCHAR] FROM purchases
    UNION ALL SELECT 'line', [purchase_id::VARCHAR, store_id, product_code] FROM purchase_lines
),
findings AS (
    SELECT rule_name, parts, count(*) AS holders
    FROM keys
    GROUP BY rule_name, parts
    HAVING holders > 1 OR list_count(parts) < len(parts)
)
SELECT rule_name, array_to_string([coalesce(part, '<null>') FOR part IN parts], ':') AS key_text,
       sum(holders)::BIGINT AS row_count
FROM findings
GROUP BY ALL
