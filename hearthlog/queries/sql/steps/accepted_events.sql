SELECT origin, polled, seq, is_first, appliance_id, event, ts,
       to_json(map_from_entries(list((item_key, value)) FILTER (item_key IS NOT NULL))) AS data,
       list((item_key, item_value) ORDER BY item_key) FILTER (item_key IS NOT NULL) AS texts
FROM $accepted_items
GROUP BY origin, polled, seq, is_first, appliance_id, event, ts
