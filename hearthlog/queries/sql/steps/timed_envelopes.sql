SELECT seq, feed_id, appliance_id, event, received_at,
       make_timestamp(
           floor(received_at)::BIGINT * 1000000 + round_even((received_at - floor(received_at)) * 1e6, 0)::BIGINT
       ) AS ts,
       CASE WHEN try(json_type(data)) = 'OBJECT' THEN data::JSON END AS data,
       CASE WHEN try(json_type(error)) = 'OBJECT' THEN error::JSON END AS error
FROM event_envelopes
