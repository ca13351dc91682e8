WITH moves AS (
    SELECT appliance_id, lag(program) OVER timeline AS from_program, program AS to_program,
           (epoch_us(trigger_time) - epoch_us(lag(end_time) OVER timeline)) / 1e6 AS seconds
    FROM $sessions
    WHERE program IS NOT NULL
    WINDOW timeline AS (PARTITION BY appliance_id ORDER BY session_id NULLS FIRST)
)
SELECT appliance_type, from_program, to_program, count(*) AS n_transitions, avg(seconds) AS mean_pause_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY appliance_type, from_program) AS share
FROM moves LEFT JOIN $appliance_registry USING (appliance_id)
WHERE from_program IS NOT NULL
GROUP BY appliance_type, from_program, to_program
