SELECT * FROM customer_docs
QUALIFY doc_id IS DISTINCT FROM min(doc_id) FILTER (first_name = 'Tavelo' AND last_name = 'Urquenal') OVER ()
