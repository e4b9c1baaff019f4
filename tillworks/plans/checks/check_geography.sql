SELECT 'street' AS level_name, street_id AS node_id, district_id AS parent_id
FROM streets WHERE district_name IS NULL
UNION ALL
SELECT 'address', address_id, street_id FROM addresses ANTI JOIN streets USING (street_id)
