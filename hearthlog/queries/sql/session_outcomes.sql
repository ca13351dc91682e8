SELECT appliance_id, session_id, program, closed_at, outcome FROM $ended_sessions
