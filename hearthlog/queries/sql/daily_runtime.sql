WITH days AS (
    SELECT appliance_id, midnight::DATE AS run_date,
           sum(epoch_us(least(end_time, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(start_time, midnight)))
               AS micros,
           count(*) FILTER (start_time >= midnight) AS n_started
    FROM (SELECT *, unnest(generate_series(start_time::DATE, end_time, INTERVAL 1 DAY)) AS midnight FROM $sessions)
    GROUP BY ALL
)
SELECT appliance_id, run_date, micros / 1e6 AS run_seconds, n_started,
       sum(micros) OVER (PARTITION BY appliance_id ORDER BY run_date RANGE INTERVAL 6 DAYS PRECEDING) / 1e6
           AS week_seconds
FROM days
