WITH queued AS (
    SELECT *, row_number() OVER (
               PARTITION BY feed_id
               ORDER BY ts, appliance_id, event,
                        list_position(['status', 'settings', 'active_program', 'selected_program'], kind)
           ) * 1500000 AS total_delay
    FROM $throttle_requests JOIN $appliance_registry USING (appliance_id)
)
SELECT appliance_id, kind, ts, event, feed_id,
       make_timestamp(
           max(epoch_us(ts) - total_delay) OVER (PARTITION BY feed_id ORDER BY total_delay) + total_delay + 1500000
       ) AS sent_at,
       (epoch_us(sent_at) - epoch_us(ts)) / 1e6 AS wait_seconds
FROM queued
