WITH runs AS (SELECT * FROM $sessions JOIN $appliance_registry USING (appliance_id))
SELECT DISTINCT ON (washer_id, washer_session_id)
       wash.appliance_id AS washer_id, wash.session_id AS washer_session_id, wash.feed_id, wash.end_time AS wash_end,
       dry.appliance_id AS dryer_id, dry.session_id AS dryer_session_id, dry.program AS dryer_program,
       (epoch_us(dry.trigger_time) - epoch_us(wash.end_time)) / 1e6 AS wait_seconds
FROM runs AS wash
LEFT JOIN runs AS dry
       ON dry.appliance_type = 'Dryer' AND dry.feed_id = wash.feed_id
      AND dry.trigger_time BETWEEN wash.end_time AND wash.end_time + INTERVAL 6 HOURS
WHERE wash.appliance_type = 'Washer'
ORDER BY dry.trigger_time, dryer_id, dryer_session_id NULLS FIRST
