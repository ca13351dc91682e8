-- Three event tables: the stored one, the same with the captured envelopes added, and the archive's.
SELECT unnest(['stored', 'enlarged']) AS history, appliance_id, event, ts, data FROM $stored_events
UNION ALL
SELECT 'enlarged', appliance_id, event, ts, data
FROM $accepted_events ANTI JOIN $stored_events USING (appliance_id, event, ts)
WHERE origin = 'captured' AND is_first AND ts IS NOT NULL
UNION ALL
SELECT 'archive', appliance_id, event, ts, data FROM $accepted_events WHERE origin = 'archive' AND is_first
