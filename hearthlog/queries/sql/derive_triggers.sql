SELECT appliance_id, event, ts, 'status' IN flags AS status, 'settings' IN flags AS settings,
       'active_program' IN flags AS active_program, 'selected_program' IN flags AS selected_program,
       'throttled' IN flags AS throttled
FROM $all_triggers
WHERE origin = 'stored'
