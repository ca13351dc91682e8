SELECT appliance_id, session_id, trigger_time, start_time, end_time, program
FROM $history_sessions
WHERE history = 'stored'
