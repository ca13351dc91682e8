WITH active AS (
    SELECT *, CASE WHEN len(json_keys(data)) > 0 THEN ts END AS counted_ts
    FROM $numbered_events
    WHERE is_active AND appliance_id <> ''
)
SELECT history, appliance_id, session_id,
       min(counted_ts) AS trigger_time,
       coalesce(min(ts) FILTER (state = 'Run'), trigger_time) AS start_time,
       max(counted_ts) AS end_time,
       min(string_split(reported, '.')[-1]) AS program,
       len(list_distinct(flatten(list(json_keys(data))))) AS n_details,
       bool_or(state = 'Aborting') AS aborted,
       max(place) AS last_place
FROM active
GROUP BY history, appliance_id, session_id
HAVING trigger_time IS NOT NULL
