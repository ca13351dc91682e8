SELECT *, row_number() OVER signal AS place, item_value IS DISTINCT FROM lag(item_value) OVER signal AS differs
FROM $stored_items
WHERE appliance_id <> ''
WINDOW signal AS (PARTITION BY appliance_id, item_key ORDER BY ts, event)
