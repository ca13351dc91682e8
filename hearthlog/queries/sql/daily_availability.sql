WITH heard AS (SELECT *, max(ts) OVER () AS horizon FROM $stored_events WHERE appliance_id <> ''),
turns AS (
    SELECT * FROM heard
    WHERE event IN ('CONNECTED', 'DISCONNECTED')
    QUALIFY event IS DISTINCT FROM lag(event) OVER (PARTITION BY appliance_id ORDER BY ts, event)
),
outages AS (
    SELECT appliance_id, ts AS down, lead(ts, 1, horizon) OVER (PARTITION BY appliance_id ORDER BY ts, event) AS up
    FROM turns
    QUALIFY event = 'DISCONNECTED'
),
days AS (
    SELECT appliance_id, min(ts) AS first_seen, horizon,
           unnest(generate_series(min(ts)::DATE, horizon, INTERVAL 1 DAY)) AS midnight
    FROM heard
    GROUP BY appliance_id, horizon
)
SELECT appliance_id, midnight::DATE AS event_date,
       (epoch_us(least(horizon, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(first_seen, midnight))) / 1e6
           AS observed_seconds,
       coalesce(
           sum(greatest(epoch_us(least(up, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(down, midnight)), 0))
               FILTER (down IS NOT NULL),
           0
       ) / 1e6 AS offline_seconds,
       count(*) FILTER (down::DATE = midnight::DATE) AS n_outages
FROM days LEFT JOIN outages USING (appliance_id)
GROUP BY ALL
