SELECT view_name, appliance_id, count(*) AS n_rows
FROM (
    SELECT 'v_appliances' AS view_name, appliance_id FROM $appliance_types
    UNION ALL SELECT 'v_events', appliance_id FROM $alert_intervals
    UNION ALL SELECT 'v_raw_events_active', appliance_id FROM $activity_state
    UNION ALL SELECT 'v_raw_events_session_id', appliance_id FROM $session_ids
    UNION ALL SELECT 'v_sessions', appliance_id FROM $sessions
)
GROUP BY ALL
