WITH heard AS (SELECT appliance_id, count(*) AS n, max(ts) AS last_seen FROM $stored_events GROUP BY ALL),
inferred AS (SELECT appliance_id, list(appliance_type) AS types FROM $appliance_types GROUP BY ALL)
SELECT appliance_id, appliance_type AS listed_type, coalesce(n, 0) AS n_events, last_seen,
       coalesce(len(types), 0) AS n_inferred_types,
       CASE
           WHEN listed_type IS NULL THEN 'unlisted'
           WHEN n IS NULL THEN 'silent'
           WHEN types IS NULL THEN 'untyped'
           WHEN types = [listed_type] THEN 'match'
           WHEN listed_type IN types THEN 'mixed'
           ELSE 'mismatch'
       END AS finding
FROM $appliance_registry FULL JOIN heard USING (appliance_id) LEFT JOIN inferred USING (appliance_id)
WHERE appliance_id <> ''
