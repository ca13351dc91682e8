WITH flagged AS (
    SELECT *,
           present AND NOT lag(present, 1, false) OVER (PARTITION BY appliance_id, alert_key ORDER BY ts, source DESC)
               AS raises
    FROM $alert_observations
)
SELECT appliance_id, alert_key, string_split(alert_key, '.')[-1] AS event, min(ts) AS start_time,
       min(CASE WHEN NOT present THEN ts END) AS end_time, coalesce(number > 0, false) AS raised
FROM (SELECT *, sum(raises::INT) OVER (PARTITION BY appliance_id, alert_key ORDER BY ts) AS number FROM flagged)
GROUP BY appliance_id, alert_key, number
