SELECT appliance_id, event, ts, is_active, session_id FROM $numbered_events WHERE history = 'stored'
