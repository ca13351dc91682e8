WITH stays AS (
    SELECT appliance_id, ts, event, string_split(item_value, '.')[-1] AS state
    FROM $stored_items
    WHERE appliance_id <> '' AND item_key = 'BSH.Common.Status.OperationState' AND item_value IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY appliance_id ORDER BY ts, event)
),
moves AS (
    SELECT appliance_id, state AS from_state, lead(state) OVER timeline AS to_state,
           (epoch_us(lead(ts) OVER timeline) - epoch_us(ts)) / 1e6 AS seconds
    FROM stays
    WINDOW timeline AS (PARTITION BY appliance_id ORDER BY ts, event)
)
SELECT appliance_type, from_state, to_state, count(*) AS n_transitions, avg(seconds) AS mean_stay_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY appliance_type, from_state) AS share
FROM moves LEFT JOIN $appliance_registry USING (appliance_id)
WHERE to_state IS NOT NULL
GROUP BY appliance_type, from_state, to_state
