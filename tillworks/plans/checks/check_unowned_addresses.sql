SELECT * FROM addresses ANTI JOIN stores USING (address_id) ANTI JOIN store_customers USING (address_id)
