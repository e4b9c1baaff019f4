SELECT * REPLACE (
    if(doc_id = min(doc_id) FILTER (document_no = '0000000101') OVER (), 'F-02', favorite_code) AS favorite_code)
FROM customer_docs
