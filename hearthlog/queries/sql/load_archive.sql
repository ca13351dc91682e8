SELECT appliance_id, event, ts, item_key, item_value, false AS added
FROM $stored_events LEFT JOIN $stored_items USING (appliance_id, event, ts)
UNION ALL
SELECT appliance_id, event, ts, item_key, item_value, true
FROM $accepted_items ANTI JOIN $stored_events USING (appliance_id, event, ts)
WHERE origin = 'archive' AND is_first
