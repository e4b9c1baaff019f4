WITH months AS (
    SELECT strftime(purchased_at, '%m') AS month_of_year, count(DISTINCT purchase_id) AS purchase_count
    FROM purchases
    WHERE purchased_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY purchase_count DESC, month_of_year)::INT AS place FROM months
