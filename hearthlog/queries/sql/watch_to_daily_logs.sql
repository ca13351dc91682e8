SELECT feed_id, ts::DATE AS log_date, appliance_id, event, count(*) AS n_lines,
       count(*) FILTER (len(json_keys(data)) > 0) AS n_with_data,
       count(*) FILTER (len(json_keys(error)) > 0) AS n_with_error,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM $all_envelopes
WHERE origin = 'live'
GROUP BY ALL
