WITH split AS (
    SELECT *,
           regexp_extract_all(frame, '(?m)^event:[ \t\r]*(.*?)[ \t\r]*$', 1) AS kinds,
           regexp_extract_all(frame, '(?m)^id:[ \t\r]*(.*?)[ \t\r]*$', 1) AS ids,
           regexp_extract_all(frame, '(?m)^data:[ \t\r]*([^ \t\r\n].*?)[ \t\r]*$', 1) AS payloads
    FROM wire_frames
)
SELECT frame_id, feed_id,
       make_timestamp(
           floor(received_at)::BIGINT * 1000000 + round_even((received_at - floor(received_at)) * 1e6, 0)::BIGINT
       ) AS ts,
       CASE
           WHEN frame = '' THEN 'empty'
           WHEN len(kinds) = 0 OR false IN [json_valid(payload) FOR payload IN payloads] THEN 'malformed'
           ELSE 'ok'
       END AS status,
       CASE WHEN status = 'ok' THEN kinds[-1] END AS event,
       CASE WHEN status = 'ok' THEN ids[-1] END AS appliance_id,
       CASE WHEN status = 'ok' THEN coalesce(starts_with(payloads[-1], '{'), false) END AS has_data,
       CASE WHEN has_data THEN payloads[-1] END AS data
FROM split
