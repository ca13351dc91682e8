SELECT appliance_id, event, ts, is_active FROM $numbered_events WHERE history = 'stored'
