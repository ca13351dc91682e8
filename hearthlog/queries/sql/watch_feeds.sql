SELECT appliance_id, event, ts, item_key, item_value FROM $accepted_items WHERE origin = 'live' AND is_first
