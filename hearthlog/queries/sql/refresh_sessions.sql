SELECT 'before' AS stage, * FROM $sessions
UNION ALL
SELECT 'after', * FROM $stream_refresh_sessions
