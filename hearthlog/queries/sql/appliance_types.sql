SELECT appliance_id, coalesce(string_split(item_value, '.')[2], '') AS appliance_type
FROM $stored_items
WHERE event = 'NOTIFY' AND item_key = 'BSH.Common.Root.SelectedProgram' AND value_type <> 'null'
GROUP BY ALL
