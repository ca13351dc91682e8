SELECT event, item_key, value_type, count(*) AS n_items, count(DISTINCT appliance_id) AS n_appliances,
       count(DISTINCT item_value) AS n_values, max(length(item_value)) AS max_length,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM $stored_items
GROUP BY ALL
