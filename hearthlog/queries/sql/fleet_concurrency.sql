WITH runs AS (SELECT start_time, end_time FROM $sessions WHERE end_time > start_time),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(start_time)), max(end_time), INTERVAL 1 HOUR)) FROM runs
),
levels AS (
    SELECT moment, date_trunc('hour', moment) AS hour_start, count(*) FILTER (step = 1) AS starts,
           sum(sum(step)) OVER (ORDER BY moment) AS running, lead(moment, 1, moment) OVER (ORDER BY moment) AS lasts_to
    FROM (
        SELECT start_time AS moment, 1 AS step FROM runs
        UNION ALL SELECT end_time, -1 FROM runs
        UNION ALL SELECT *, 0 FROM hours
    )
    GROUP BY moment
)
SELECT hour_start, max(running)::BIGINT AS peak_running,
       sum(running * (epoch_us(lasts_to) - epoch_us(moment))) / 3600e6 AS mean_running, sum(starts)::BIGINT AS n_started
FROM levels
GROUP BY ALL
