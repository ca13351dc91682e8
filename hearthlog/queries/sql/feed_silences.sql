SELECT *, (epoch_us(silence_end) - epoch_us(silence_start)) / 1e6 AS silence_seconds
FROM $stream_feed_silences
WHERE silence_end IS NOT NULL
