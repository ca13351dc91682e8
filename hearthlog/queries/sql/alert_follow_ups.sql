SELECT one.alert_key AS first_key, other.alert_key AS next_key, n_first,
       count(DISTINCT (appliance_id, one.alert_start)) AS n_followed, n_followed / n_first AS confidence
FROM (SELECT *, count(*) OVER (PARTITION BY alert_key) AS n_first FROM $faults) AS one
JOIN $faults AS other USING (appliance_id)
WHERE one.alert_key <> other.alert_key AND epoch_us(other.alert_start) - epoch_us(one.alert_start) BETWEEN 1 AND 3600e6
GROUP BY first_key, next_key, n_first
