SELECT run.*, closing.ts AS closed_at,
       CASE
           WHEN aborted THEN 'aborted'
           WHEN closing.ts IS NULL THEN 'open'
           WHEN closing.is_active THEN 'split'
           WHEN closing.event IN ('CONNECTED', 'DISCONNECTED') THEN 'connection'
           WHEN closing.finished OR closing.state = 'Finished' THEN 'finished'
           WHEN closing.state = 'Error' THEN 'error'
           ELSE 'stopped'
       END AS outcome
FROM (SELECT *, last_place + 1 AS place FROM $history_sessions WHERE history = 'stored') AS run
LEFT JOIN $numbered_events AS closing USING (history, appliance_id, place)
