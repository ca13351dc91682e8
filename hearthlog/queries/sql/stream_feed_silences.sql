SELECT feed_id, ts AS silence_start, lead(ts) OVER (PARTITION BY feed_id ORDER BY ts) AS silence_end
FROM $parse_stream_frames
WHERE status = 'ok'
QUALIFY coalesce(silence_end, max(ts) OVER ()) > ts + INTERVAL 120 SECONDS
