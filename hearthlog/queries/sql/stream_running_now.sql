SELECT appliance_id, arg_max(active, place) AS is_active, max(ts) FILTER (changed) AS state_since,
       arg_max_null(CASE WHEN active THEN program END, place) AS active_program, max(ts) AS last_seen
FROM (
    SELECT appliance_id, ts, place, is_active AS active, active_program AS program,
           is_active IS DISTINCT FROM lag(is_active) OVER (PARTITION BY appliance_id ORDER BY place) AS changed
    FROM $numbered_events
    WHERE history = 'stored' AND appliance_id <> ''
)
GROUP BY appliance_id
