WITH RECURSIVE marks AS (
    SELECT customer_id, unnest(['d' || nullif(trim(document_no, ' '), ''),
                                'e' || nullif(lower(trim(email, ' ')), '')]) AS mark
    FROM store_customers
), reach(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM store_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN marks a ON a.customer_id = r.other_id JOIN marks b USING (mark)
)
SELECT customer_id, min(other_id) AS person_id, count(*) AS record_count FROM reach GROUP BY customer_id
