SELECT sink, ts::DATE AS event_date, coalesce(appliance_id, '') AS appliance_id, event,
       count(*) AS n_rows, max(ts) AS last_ts
FROM (
    SELECT 'log' AS sink, appliance_id, event, ts FROM $timed_envelopes
    UNION ALL
    SELECT 'table', appliance_id, event, ts FROM $accepted_events WHERE origin = 'captured' AND is_first
)
WHERE ts IS NOT NULL
GROUP BY ALL
