SELECT count(*) AS customers, count(email) AS with_email, count(phone) AS with_phone,
       count(birth_date) AS with_birth_date
FROM store_customers
