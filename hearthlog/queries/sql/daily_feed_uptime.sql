WITH feeds AS (
    SELECT feed_id, min(ts) AS first_heard, max(max(ts)) OVER () AS horizon
    FROM $parse_stream_frames
    WHERE status = 'ok'
    GROUP BY feed_id
),
days AS (
    SELECT *, least(horizon, midnight + INTERVAL 1 DAY) AS day_end
    FROM (SELECT *, unnest(generate_series(first_heard::DATE, horizon, INTERVAL 1 DAY)) AS midnight FROM feeds)
),
totals AS (
    SELECT feed_id, midnight::DATE AS event_date, count(*) FILTER (silence_start::DATE = midnight::DATE) AS n_timeouts,
           (epoch_us(day_end) - epoch_us(greatest(first_heard, midnight))) / 1e6 AS observed_seconds,
           coalesce(
               sum(greatest(epoch_us(least(silence_end, day_end)) - epoch_us(greatest(silence_start, midnight)), 0))
                   FILTER (silence_start IS NOT NULL),
               0
           ) / 1e6 AS silent_seconds
    FROM days LEFT JOIN $stream_feed_silences USING (feed_id)
    GROUP BY ALL
)
SELECT *, if(observed_seconds = 0, 1, 1 - silent_seconds / observed_seconds) AS uptime FROM totals
