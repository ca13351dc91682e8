SELECT DISTINCT ON (appliance_id, item_key) appliance_id, item_key, item_value, value_type, ts AS updated_at, event
FROM $stored_items
WHERE appliance_id <> ''
ORDER BY ts DESC, event DESC
