SELECT appliance_id, 'START-UP' AS event, listed_at AS ts,
       true AS status, true AS settings, true AS active_program, true AS selected_program, false AS throttled
FROM $appliance_registry
