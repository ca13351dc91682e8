SELECT appliance_id, event, ts, item_key, item_value
FROM $accepted_items
WHERE origin = 'captured' AND is_first AND ts IS NOT NULL
