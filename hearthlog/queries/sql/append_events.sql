SELECT * FROM $export_database ANTI JOIN $stored_events USING (appliance_id, event, ts)
