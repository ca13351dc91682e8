WITH stored AS (
    SELECT appliance_id, event, ts, true AS in_table,
           list((item_key, item_value) ORDER BY item_key) FILTER (item_key IS NOT NULL) AS stored_texts
    FROM $stored_events LEFT JOIN $stored_items USING (appliance_id, event, ts)
    GROUP BY ALL
),
archived AS (SELECT *, true AS in_archive FROM $accepted_events WHERE origin = 'archive' AND is_first)
SELECT appliance_id, ts::DATE AS event_date,
       count(*) FILTER (in_table AND in_archive AND texts IS NOT DISTINCT FROM stored_texts) AS n_equal,
       count(*) FILTER (in_table AND in_archive AND texts IS DISTINCT FROM stored_texts) AS n_different,
       count(*) FILTER (in_table IS NULL) AS n_archive_only,
       count(*) FILTER (in_archive IS NULL) AS n_table_only
FROM stored FULL JOIN archived USING (appliance_id, event, ts)
GROUP BY ALL
