SELECT appliance_id, session_id, trigger_time, start_time, end_time, program, closed_at
FROM $ended_sessions
WHERE closed_at IS NOT NULL
