WITH parsed AS (
    SELECT *, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS line,
           try_cast(line ->> 'timestamp' AS DOUBLE) AS seconds,
           coalesce(json_type(line, '$.timestamp'), 'NULL') AS time_type
    FROM archive_lines
)
SELECT line_id, feed_id, file_name,
       CASE
           WHEN regexp_full_match(line_text, '[ \t\r]*') THEN 'blank'
           WHEN json_type(line, '$.event') IS DISTINCT FROM 'VARCHAR' THEN 'malformed'
           WHEN json_type(line, '$.appliance_id') NOT IN ('VARCHAR', 'NULL') THEN 'malformed'
           WHEN time_type = 'NULL' THEN 'no_timestamp'
           WHEN time_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND seconds BETWEEN 0 AND 1e11 THEN 'ok'
           ELSE 'malformed'
       END AS status,
       line ->> 'appliance_id' AS appliance_id, line ->> 'event' AS event,
       try(make_timestamp(floor(seconds)::BIGINT * 1000000 + round_even((seconds - floor(seconds)) * 1e6, 0)::BIGINT))
           AS ts,
       CASE WHEN json_type(line, '$.data') = 'OBJECT' THEN line -> 'data' END AS data,
       CASE WHEN json_type(line, '$.error') = 'OBJECT' THEN line -> 'error' END AS error
FROM parsed
