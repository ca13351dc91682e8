SELECT appliance_id, event, max(n) AS n
FROM (
    SELECT * FROM $stream_event_counts
    UNION ALL
    SELECT NULL, 'KEEP-ALIVE', 0
    UNION ALL
    SELECT appliance_id,
           unnest(['STATUS', 'EVENT', 'NOTIFY', 'CONNECTED', 'DISCONNECTED', 'PAIRED', 'DEPAIRED', 'STATUS-REQUEST',
                   'SETTINGS-REQUEST', 'ACTIVE-PROGRAM-REQUEST', 'SELECTED-PROGRAM-REQUEST']),
           0
    FROM $appliance_registry
)
GROUP BY ALL
