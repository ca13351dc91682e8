SELECT alert_key, count(*) AS n_raised, count(DISTINCT appliance_id) AS n_appliances,
       count(*) - count(end_time) AS n_open, quantile_cont(seconds, 0.5) AS median_seconds,
       quantile_cont(seconds, 0.9) AS p90_seconds, max(seconds) AS max_seconds
FROM (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds FROM $alert_intervals WHERE raised)
GROUP BY ALL
