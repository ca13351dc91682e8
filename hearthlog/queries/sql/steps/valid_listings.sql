WITH parsed AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS answer,
           answer -> '$.data.homeappliances[*]' AS entries
    FROM appliance_listings
)
SELECT listing_id, feed_id, received_at, entries,
       make_timestamp(
           floor(received_at)::BIGINT * 1000000 + round_even((received_at - floor(received_at)) * 1e6, 0)::BIGINT
       ) AS listed_at,
       row_number() OVER in_feed AS listing_no, lead(listing_id) OVER in_feed IS NULL AS is_current
FROM parsed
WHERE NOT json_exists(answer, '$.error')
  AND json_type(answer, '$.data.homeappliances') = 'ARRAY'
  AND len([1 FOR entry IN entries IF json_type(entry, '$.haId') = 'VARCHAR' AND json_type(entry, '$.type') = 'VARCHAR'])
      = len(entries)
WINDOW in_feed AS (PARTITION BY feed_id ORDER BY received_at, listing_id)
