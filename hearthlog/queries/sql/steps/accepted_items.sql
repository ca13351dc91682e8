-- One row per item of each accepted envelope, or one row with a null key. is_first marks the winners of event keys.
WITH shaped AS (
    SELECT *,
           CASE WHEN json_type(error, '$.key') = 'VARCHAR' THEN error ->> 'key' END AS failure,
           CASE event WHEN 'ACTIVE-PROGRAM-REQUEST' THEN 'Active' WHEN 'SELECTED-PROGRAM-REQUEST' THEN 'Selected' END
               AS asked,
           'BSH.Common.Root.' || asked || 'Program' AS program_key,
           CASE event WHEN 'STATUS-REQUEST' THEN '$.status' WHEN 'SETTINGS-REQUEST' THEN '$.settings' ELSE '$.items' END
               AS list,
           CASE
               WHEN event = 'KEEP-ALIVE' OR length(failure) = 3 THEN []
               WHEN len(json_keys(error)) > 0 AND failure IS NULL THEN NULL
               WHEN asked IS NOT NULL THEN CASE
                   WHEN failure IN ('SDK.Error.NoProgram' || asked,
                                    'SDK.Error.HomeAppliance.Connection.Initialization.Failed')
                       THEN [json_object('key', program_key, 'value', NULL)]
                   WHEN json_type(data, '$.options') = 'ARRAY' AND json_exists(data, '$.key')
                       THEN (data -> '$.options[*]') || [json_object('key', program_key, 'value', data -> 'key')]
               END
               WHEN error IS NOT NULL THEN []
               WHEN event IN ('CONNECTED', 'DISCONNECTED') THEN if(json_exists(data, '$.key'), [data], [])
               WHEN json_type(data, list) = 'ARRAY' THEN json_extract(json_extract(data, list), '$[*]')
           END AS entries
    FROM $all_envelopes
),
accepted AS (
    SELECT origin, polled, seq, coalesce(appliance_id, '') AS appliance_id, event, ts, entries,
           row_number() OVER (PARTITION BY origin, coalesce(appliance_id, ''), event, ts ORDER BY polled, seq) = 1
               AS is_first
    FROM shaped
    WHERE len([1 FOR entry IN entries IF json_type(entry, '$.key') = 'VARCHAR' AND json_exists(entry, '$.value')])
          = len(entries)
),
listed AS (
    SELECT * EXCLUDE (entries), entries[place] ->> 'key' AS item_key, entries[place] -> 'value' AS value
    FROM (SELECT *, unnest(generate_series(1, greatest(len(entries), 1))) AS place FROM accepted)
)
SELECT *, if(json_type(value) = 'DOUBLE', regexp_replace(value ->> '$', '\.0$', ''), value ->> '$') AS item_value
FROM listed
QUALIFY place = max(place) OVER (PARTITION BY origin, polled, seq, item_key)
