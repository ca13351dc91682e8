SELECT appliance_type, program, count(*) AS n_sessions, count(DISTINCT appliance_id) AS n_appliances,
       sum(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS total_seconds,
       median((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS median_seconds,
       count(*) FILTER (start_time > trigger_time + INTERVAL 60 SECONDS) AS n_delayed
FROM $sessions LEFT JOIN $appliance_registry USING (appliance_id)
GROUP BY ALL
