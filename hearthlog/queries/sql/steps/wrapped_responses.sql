WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS answer FROM poll_responses
)
SELECT response_id, feed_id, appliance_id, request, request || '-REQUEST' AS event,
       make_timestamp(
           floor(received_at)::BIGINT * 1000000 + round_even((received_at - floor(received_at)) * 1e6, 0)::BIGINT
       ) AS ts,
       CASE
           WHEN json_exists(answer, '$.error') THEN 'error'
           WHEN json_exists(answer, '$.data') THEN 'data'
           ELSE 'malformed'
       END AS status,
       answer ->> '$.error.key' AS error_key,
       CASE WHEN status = 'data' AND json_type(answer, '$.data') = 'OBJECT' THEN answer -> 'data' END AS data,
       CASE WHEN json_type(answer, '$.error') = 'OBJECT' THEN answer -> 'error' END AS error
FROM parsed
