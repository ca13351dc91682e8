WITH gone AS (SELECT * FROM $sessions EXCEPT SELECT * FROM $stream_refresh_sessions),
came AS (SELECT * FROM $stream_refresh_sessions EXCEPT SELECT * FROM $sessions)
SELECT came.*, if(gone.appliance_id IS NULL, 'insert', 'update') AS change_type
FROM came
LEFT JOIN gone ON came.appliance_id = gone.appliance_id AND came.session_id IS NOT DISTINCT FROM gone.session_id
UNION ALL
SELECT gone.*, 'delete'
FROM gone
ANTI JOIN came ON came.appliance_id = gone.appliance_id AND came.session_id IS NOT DISTINCT FROM gone.session_id
