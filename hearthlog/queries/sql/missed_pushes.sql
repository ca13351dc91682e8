SELECT appliance_id, item_key, count(*) AS n_checks, count(*) FILTER (differs) AS n_misses,
       max(ts) FILTER (differs) AS last_miss
FROM $item_changes
WHERE event = 'STATUS-REQUEST' AND place > 1
GROUP BY ALL
