SELECT feed_id, count(*) AS n_envelopes, count(*) FILTER (lateness > 0) AS n_late,
       count(*) FILTER (lateness > 21600) AS n_past_refresh, max(lateness) AS max_late_seconds
FROM (
    SELECT feed_id, (epoch_us(max(ts) OVER (PARTITION BY feed_id ORDER BY seq)) - epoch_us(ts)) / 1e6 AS lateness
    FROM $timed_envelopes
    WHERE ts IS NOT NULL
)
GROUP BY ALL
