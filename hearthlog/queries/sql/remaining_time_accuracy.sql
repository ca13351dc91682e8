WITH readings AS (
    SELECT program, (appliance_id, last_place) AS run, (epoch_us(closed_at) - epoch_us(ts)) / 1e6 AS truth,
           try_cast(remaining AS DOUBLE) AS announced
    FROM $ended_sessions AS ended JOIN $numbered_events AS reading USING (history, appliance_id)
    WHERE outcome = 'finished' AND ended.session_id IS NOT DISTINCT FROM reading.session_id
      AND is_active AND ts >= start_time AND json_type(remaining) IN ('UBIGINT', 'DOUBLE') AND announced > 0
)
SELECT program, CASE WHEN truth < 900 THEN 'near' WHEN truth < 3600 THEN 'mid' ELSE 'far' END AS horizon,
       count(*) AS n_readings, count(DISTINCT run) AS n_sessions,
       avg(announced - truth) AS mean_error_seconds, avg(abs(announced - truth)) AS mean_abs_error_seconds
FROM readings
GROUP BY ALL
