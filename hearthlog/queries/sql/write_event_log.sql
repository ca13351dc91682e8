SELECT feed_id, ts::DATE AS log_date, appliance_id, event, ts,
       coalesce(len(json_keys(data)) > 0, false) AS has_data,
       coalesce(len(json_keys(error)) > 0, false) AS has_error
FROM $timed_envelopes
WHERE ts IS NOT NULL
