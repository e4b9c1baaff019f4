WITH named AS (
    SELECT customer_id, array_to_string(list_filter([
        regexp_replace(translate(lower(part), 'áàâãäéèêëíìîïóòôõöúùûüçñ', 'aaaaaeeeeiiiiooooouuuucn'), '[^a-z0-9-]', '', 'g')
        FOR part IN [first_name, last_name, customer_id::VARCHAR]
    ], lambda part: part <> ''), '.') AS local_part
    FROM store_customers
)
SELECT customer_id, printf('C%09d', customer_id) AS card_no,
       if(length(local_part) <= 64, local_part, customer_id::VARCHAR) || '@members.example' AS mail_alias,
       'customer:' || customer_id AS entry_key
FROM named
