SELECT appliance_id, kind, ts, event, forced FROM $all_candidates WHERE origin = 'stored'
