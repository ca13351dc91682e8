SELECT appliance_id, count(*) AS n_readings, min(skew) AS min_skew, median(skew) AS median_skew, max(skew) AS max_skew
FROM (
    SELECT appliance_id, (entry ->> 'timestamp')::DOUBLE - received_at AS skew
    FROM (SELECT *, unnest(data -> '$.items[*]') AS entry FROM $timed_envelopes)
    WHERE appliance_id <> '' AND ts IS NOT NULL AND json_type(entry, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
GROUP BY ALL
