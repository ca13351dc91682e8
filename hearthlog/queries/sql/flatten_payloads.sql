SELECT seq, item_key, item_value,
       CASE json_type(value)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
           WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(value))
       END AS value_type
FROM $accepted_items
WHERE origin = 'captured'
