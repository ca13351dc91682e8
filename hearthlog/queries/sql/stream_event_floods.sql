SELECT appliance_id, time_bucket(INTERVAL 5 MINUTES, ts) - to_minutes(back) AS period_start,
       count(*) AS n_events, count(*) FILTER (event = 'EVENT') AS n_alerts
FROM (SELECT *, unnest([0, 5]) AS back FROM $stored_events)
WHERE appliance_id <> '' AND NOT ends_with(event, '-REQUEST')
GROUP BY ALL
HAVING count(*) >= 20
