WITH heard AS (
    SELECT feed_id, (epoch_us(max(max(ts)) OVER ()) - epoch_us(max(ts) FILTER (status = 'ok'))) / 1e6 AS age
    FROM $parse_stream_frames
    GROUP BY feed_id
)
SELECT feed_id, coalesce(age, -1) AS seconds_since_last_event, coalesce(len(entries), 0) AS n_appliances
FROM (SELECT feed_id FROM wire_frames UNION SELECT feed_id FROM appliance_listings)
LEFT JOIN heard USING (feed_id)
LEFT JOIN (SELECT * FROM $valid_listings WHERE is_current) USING (feed_id)
