SELECT * EXCLUDE (entries), entries[place] ->> 'haId' AS appliance_id, entries[place] ->> 'type' AS appliance_type
FROM (SELECT *, generate_subscripts(entries, 1) AS place FROM $valid_listings)
QUALIFY place = min(place) OVER (PARTITION BY listing_id, appliance_id)
