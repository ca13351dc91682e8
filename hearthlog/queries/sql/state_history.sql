SELECT appliance_id, item_key, row_number() OVER signal AS version_no, item_value,
       ts AS valid_from, lead(ts) OVER signal AS valid_to, lead(place, 1, n_items + 1) OVER signal - place AS n_reports
FROM (SELECT *, count(*) OVER (PARTITION BY appliance_id, item_key) AS n_items FROM $item_changes)
WHERE differs OR place = 1
WINDOW signal AS (PARTITION BY appliance_id, item_key ORDER BY place)
