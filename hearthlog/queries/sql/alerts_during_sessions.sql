SELECT appliance_id, session_id, alert_key, alert_start,
       (epoch_us(least(end_time, alert_end)) - epoch_us(greatest(trigger_time, alert_start))) / 1e6 AS overlap_seconds,
       alert_start >= trigger_time AS raised_during
FROM $sessions JOIN $faults USING (appliance_id)
WHERE overlap_seconds >= 0
