WITH judged AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS answer,
           answer -> '$.data.programs[*]' AS entries,
           CASE
               WHEN json_exists(answer, '$.error') THEN CASE answer ->> '$.error.key'
                   WHEN 'SDK.Error.UnsupportedOperation' THEN 'unsupported'
                   WHEN 'SDK.Error.HomeAppliance.Connection.Initialization.Failed' THEN 'unknown'
                   WHEN 'SDK.Error.WrongOperationState' THEN 'unknown'
                   ELSE 'error'
               END
               WHEN json_type(answer, '$.data.programs') = 'ARRAY'
                    AND len([1 FOR entry IN entries IF json_type(entry, '$.key') = 'VARCHAR']) = len(entries)
                   THEN if(len(entries) > 0, 'supported', 'unsupported')
               ELSE 'error'
           END AS support,
           row_number() OVER (PARTITION BY appliance_id ORDER BY received_at, answer_id) AS place
    FROM program_listings
),
chosen AS (
    SELECT DISTINCT ON (appliance_id) *
    FROM judged
    ORDER BY CASE WHEN support IN ('supported', 'unsupported') THEN place END NULLS LAST, place DESC
)
SELECT DISTINCT appliance_id, unnest(if(support = 'supported', answer ->> '$.data.programs[*].key', [NULL])) AS program,
       support,
       make_timestamp(
           floor(received_at)::BIGINT * 1000000 + round_even((received_at - floor(received_at)) * 1e6, 0)::BIGINT
       ) AS answered_at
FROM chosen
