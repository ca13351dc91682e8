SELECT DISTINCT ON (appliance_id, session_id, item_key) appliance_id, session_id, item_key, item_value, value_type
FROM $session_ids JOIN $stored_items USING (appliance_id, event, ts)
WHERE is_active AND appliance_id <> ''
ORDER BY ts DESC, event DESC
