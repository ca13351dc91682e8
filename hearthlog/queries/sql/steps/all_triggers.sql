-- The triggers of the stored events and those of the captured frames.
WITH first_frames AS (
    SELECT DISTINCT ON (appliance_id, event, ts) * FROM $parse_stream_frames WHERE status = 'ok' ORDER BY frame_id
),
both_origins AS (
    SELECT 'stored' AS origin, * FROM $stored_events
    UNION ALL
    SELECT 'live', frame.appliance_id, frame.event, frame.ts, flat.data
    FROM first_frames AS frame LEFT JOIN $accepted_events AS flat ON origin = 'live' AND NOT polled AND seq = frame_id
)
SELECT origin, appliance_id, event, ts,
       CASE
           WHEN event IN ('CONNECTED', 'PAIRED') THEN ['status', 'settings', 'active_program', 'selected_program']
           WHEN event IN ('NOTIFY', 'EVENT') THEN ['status', 'throttled']
           WHEN event <> 'STATUS' THEN NULL
           WHEN (data ->> '/BSH.Common.Status.OperationState') = 'BSH.Common.EnumType.OperationState.Run'
               THEN ['active_program', 'settings']
           WHEN (data -> '/BSH.Common.Status.LocalControlActive')::VARCHAR = 'false'
               THEN ['active_program', 'selected_program', 'throttled']
       END AS flags
FROM both_origins
WHERE appliance_id <> '' AND flags IS NOT NULL
