SELECT * FROM product_docs
UNION ALL
SELECT coalesce(max(doc_id), 0) + 1, 'ST-0000001', 'D-01', 'Torcuvelli', 3000, 'S', NULL FROM product_docs
