WITH gaps AS (SELECT unnest([900, 1800, 3600, 5400, 10800])::BIGINT AS gap_seconds),
flagged AS (
    SELECT *,
           activates AND silence > 0
           OR is_active AND silence > gap_seconds * 1e6
           OR active_program <> lag(active_program) OVER (PARTITION BY gap_seconds, appliance_id ORDER BY place) AS flag
    FROM (SELECT *, unnest((SELECT list(gap_seconds) FROM gaps)) AS gap_seconds FROM $numbered_events)
    WHERE history = 'stored' AND appliance_id <> ''
),
found AS (
    SELECT gap_seconds, epoch(max(ts) - min(ts)) AS seconds, count(reported) AS n_named
    FROM (SELECT *, sum(flag::INT) OVER (PARTITION BY gap_seconds, appliance_id ORDER BY place) AS number FROM flagged)
    WHERE is_active AND len(json_keys(data)) > 0
    GROUP BY gap_seconds, appliance_id, number
)
SELECT gap_seconds, count(seconds) AS n_sessions, count(*) FILTER (n_named = 0) AS n_without_program,
       count(*) FILTER (seconds = 0) AS n_instant, coalesce(sum(round(seconds * 1e6)), 0) / 1e6 AS total_seconds
FROM gaps LEFT JOIN found USING (gap_seconds)
GROUP BY ALL
