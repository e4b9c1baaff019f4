SELECT DISTINCT purchase_id, purchased_at::DATE AS sale_date, strftime(purchased_at, '%Y-%m') AS sale_month,
       strftime(purchased_at, '%m') AS month_of_year
FROM purchases
