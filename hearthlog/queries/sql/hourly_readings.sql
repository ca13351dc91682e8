SELECT appliance_id, item_key, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings, min(reading) AS min_value,
       max(reading) AS max_value, avg(reading) AS mean_value, last(reading ORDER BY ts, event) AS last_reading
FROM (SELECT *, item_value::DOUBLE AS reading FROM $stored_items WHERE appliance_id <> '' AND value_type = 'number')
GROUP BY ALL
