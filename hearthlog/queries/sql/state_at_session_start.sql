SELECT DISTINCT ON (appliance_id, session_id, item_key)
       appliance_id, session_id, item_key, start_time, item_value, ts AS reported_at
FROM $sessions JOIN $stored_items USING (appliance_id)
WHERE ts <= start_time AND (contains(item_key, '.Option.') OR contains(item_key, '.Setting.'))
ORDER BY ts DESC, event DESC
