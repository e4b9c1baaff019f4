SELECT kind, min(price_per_kg) AS min_price, max(price_per_kg) AS max_price,
       round(((sum(price_per_kg) * 1000)::HUGEINT // nullif(count(price_per_kg), 0))::DECIMAL(34, 0) * 0.001, 2)
           AS mean_price,
       stddev_samp(price_per_kg)::DECIMAL(12, 2) AS std_dev
FROM products
GROUP BY kind
