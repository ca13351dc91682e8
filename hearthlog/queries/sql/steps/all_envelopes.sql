-- Envelopes by origin: the captured ones, the archive's lines, and the live feeds with frames before responses.
SELECT 'captured' AS origin, false AS polled, seq, feed_id, appliance_id, event, ts, data, error
FROM $timed_envelopes
UNION ALL
SELECT 'archive', false, line_id, feed_id, appliance_id, event, ts, data, error
FROM $decoded_lines WHERE status = 'ok'
UNION ALL
SELECT 'live', false, frame_id, feed_id, appliance_id, event, ts, data::JSON, NULL
FROM $parse_stream_frames WHERE status = 'ok'
UNION ALL
SELECT 'live', true, response_id, feed_id, appliance_id, event, ts, data, error
FROM $wrapped_responses WHERE status <> 'malformed'
