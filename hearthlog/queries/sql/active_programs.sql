SELECT appliance_id, event, ts, is_active, run_id, active_program FROM $numbered_events WHERE history = 'stored'
