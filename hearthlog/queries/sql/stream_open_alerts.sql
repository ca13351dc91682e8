SELECT appliance_id, alert_key, min(ts) AS open_since, max(ts) AS last_reported, count(*) AS n_reports
FROM (
    SELECT *, max(ts) FILTER (NOT present) OVER (PARTITION BY appliance_id, alert_key) AS cleared_at
    FROM $alert_observations
)
WHERE present AND appliance_id <> '' AND coalesce(ts > cleared_at, true)
GROUP BY ALL
