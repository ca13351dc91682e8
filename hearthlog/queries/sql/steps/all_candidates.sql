WITH triggers AS (
    SELECT * FROM $all_triggers SEMI JOIN $appliance_registry USING (appliance_id)
    UNION ALL
    SELECT unnest(['stored', 'live']), appliance_id, event, ts,
           ['status', 'settings', 'active_program', 'selected_program']
    FROM $initial_triggers
)
SELECT *
FROM (SELECT origin, appliance_id, unnest(flags) AS kind, ts, event, 'throttled' NOT IN flags AS forced FROM triggers)
WHERE kind IN ('status', 'settings')
   OR kind <> 'throttled' AND appliance_id IN (SELECT appliance_id FROM $program_catalog WHERE support = 'supported')
