SELECT store_id, opened_on <= DATE '2026-06-09' AS is_open, (DATE '2026-06-09' - opened_on)::INT AS days_open,
       greatest(opened_on, DATE '2026-06-09' - 730) AS history_from
FROM stores
