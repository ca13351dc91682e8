SELECT program, item_key,
       row_number() OVER (PARTITION BY program, item_key ORDER BY count(*) DESC, item_value) AS place,
       item_value, count(*) AS n_sessions, count(*) / sum(count(*)) OVER (PARTITION BY program, item_key) AS share
FROM $session_details AS detail
JOIN $sessions AS run
  ON run.appliance_id = detail.appliance_id AND run.session_id IS NOT DISTINCT FROM detail.session_id
WHERE contains(item_key, '.Option.') AND item_value IS NOT NULL AND program IS NOT NULL
  AND item_key NOT IN (
      'BSH.Common.Option.RemainingProgramTime', 'Unit.Shared.Option.Progress', 'Unit.Shared.Option.StartsIn'
  )
GROUP BY program, item_key, item_value
QUALIFY place <= 3
