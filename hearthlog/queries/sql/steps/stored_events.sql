-- The event table, with null data where the text is not a JSON object.
SELECT appliance_id, event, make_timestamp(epoch_us(ts)) AS ts,
       CASE WHEN try(json_type(data)) = 'OBJECT' THEN data::JSON END AS data
FROM appliance_events
