SELECT appliance_id, kind, ts, event, forced FROM $due_requests WHERE origin = 'stored'
