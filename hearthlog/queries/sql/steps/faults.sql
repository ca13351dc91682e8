SELECT appliance_id, alert_key, start_time AS alert_start, end_time AS alert_end
FROM $alert_intervals
WHERE raised AND alert_key <> 'BSH.Common.Event.ProgramFinished'
