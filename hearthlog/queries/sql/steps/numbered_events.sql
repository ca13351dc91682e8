WITH labelled AS (
    SELECT *,
           data ->> '/BSH.Common.Root.ActiveProgram' AS reported,
           data ->> '/BSH.Common.Status.OperationState' AS full_state,
           regexp_extract(full_state, '^BSH\.Common\.EnumType\.OperationState\.(\w+)$', 1) AS state,
           (data ->> '/BSH.Common.Event.ProgramFinished') = 'BSH.Common.EnumType.EventPresentState.Present' AS finished,
           data -> '/BSH.Common.Option.RemainingProgramTime' AS remaining,
           CASE
               WHEN finished OR event IN ('CONNECTED', 'DISCONNECTED') THEN false
               WHEN reported IS NOT NULL AND coalesce(remaining::VARCHAR, '') NOT IN ('0', '0.0', '"0"', 'null')
                   THEN true
               ELSE state IN ('Run', 'Pause', 'Aborting', 'DelayedStart')
           END AS label
    FROM $histories
),
filled AS (
    SELECT *, coalesce(last_value(label IGNORE NULLS) OVER timeline, false) AS is_active,
           row_number() OVER timeline AS place, epoch_us(ts) - epoch_us(lag(ts) OVER timeline) AS silence
    FROM labelled
    WINDOW timeline AS (PARTITION BY history, appliance_id ORDER BY ts, event)
),
activations AS (
    SELECT *, is_active AND NOT lag(is_active) OVER (PARTITION BY history, appliance_id ORDER BY place) AS activates
    FROM filled
),
runs AS (
    SELECT *, sum(activates::INT) OVER (PARTITION BY history, appliance_id ORDER BY place)::BIGINT AS run_id
    FROM activations
),
programs AS (
    SELECT *,
           arg_max(reported, place) OVER (PARTITION BY history, appliance_id, run_id ORDER BY place) AS active_program
    FROM runs
),
starts AS (
    SELECT *,
           activates AND silence > 0
           OR is_active AND silence > 5400e6
           OR active_program <> lag(active_program) OVER (PARTITION BY history, appliance_id ORDER BY place) AS opens
    FROM programs
)
SELECT *, sum(opens::INT) OVER (PARTITION BY history, appliance_id ORDER BY place)::BIGINT AS session_id FROM starts
