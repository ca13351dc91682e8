WITH placed AS (
    SELECT *, count(*) FILTER (error_key IS DISTINCT FROM '429') OVER in_feed AS served,
           lead(ts) OVER in_feed AS next_ts
    FROM $wrapped_responses
    WHERE status <> 'malformed'
    WINDOW in_feed AS (PARTITION BY feed_id ORDER BY ts, response_id)
)
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY served) AS episode_no,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_responses, count(DISTINCT appliance_id) AS n_appliances,
       last(next_ts ORDER BY ts, response_id) AS recovered_at
FROM placed
WHERE error_key = '429'
GROUP BY feed_id, served
