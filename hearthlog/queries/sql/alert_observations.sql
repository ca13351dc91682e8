WITH reports AS (
    SELECT appliance_id, item_key AS alert_key, ts, event AS source,
           item_value = 'BSH.Common.EnumType.EventPresentState.Present' AS present
    FROM $stored_items
    WHERE event = 'EVENT' AND contains(item_key, '.Event.')
)
SELECT * FROM reports
UNION
SELECT appliance_id, alert_key, lost.ts, event, false
FROM $stored_events AS lost LEFT JOIN reports USING (appliance_id)
WHERE event = 'DISCONNECTED'
