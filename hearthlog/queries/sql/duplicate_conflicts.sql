SELECT appliance_id, event, ts, count(*) AS n_envelopes, min(seq) AS kept_seq, max(seq) AS last_seq,
       count(*) FILTER (texts IS DISTINCT FROM kept) AS n_conflicting
FROM (
    SELECT *, first_value(texts) OVER (PARTITION BY appliance_id, event, ts ORDER BY seq) AS kept
    FROM $accepted_events
    WHERE origin = 'captured' AND ts IS NOT NULL
)
GROUP BY ALL
HAVING count(*) > 1
