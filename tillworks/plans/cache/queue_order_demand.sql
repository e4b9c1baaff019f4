WITH messages AS (
    SELECT entry_key, try_cast(payload AS JSON) AS body
    FROM (SELECT DISTINCT * FROM kv_commands WHERE op = 'RPUSH')
), orders AS (
    SELECT entry_key, body ->> 'product_code' AS code, try_cast(body ->> 'kg' AS DECIMAL(38, 20)) AS kg,
           json_type(body, 'product_code') = 'VARCHAR'
               AND json_type(body, 'kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(kg) < 10000000 AS readable
    FROM messages
)
SELECT entry_key, if(readable, code, NULL) AS product_code, count(*) AS messages,
       sum(round(kg, 3)) FILTER (readable) AS ordered_kg
FROM orders
GROUP BY ALL
