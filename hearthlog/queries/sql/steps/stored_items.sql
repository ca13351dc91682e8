SELECT appliance_id, event, ts, item.key AS item_key,
       CASE item.type
           WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
           WHEN 'DOUBLE' THEN 'number' ELSE lower(item.type)
       END AS value_type,
       if(item.type = 'DOUBLE', regexp_replace(item.value ->> '$', '\.0$', ''), item.value ->> '$') AS item_value
FROM $stored_events, json_each(data) AS item
