SELECT appliance_id, event, ts, label FROM $numbered_events WHERE history = 'stored'
