WITH uses AS (
    SELECT program, list(use) AS uses
    FROM (
        SELECT appliance_id, program, 'offered' AS use FROM $program_catalog
        UNION
        SELECT appliance_id, item_value, string_split(item_key, '.')[-1] FROM $stored_items
        WHERE item_key IN ('BSH.Common.Root.SelectedProgram', 'BSH.Common.Root.ActiveProgram')
    )
    WHERE appliance_id <> '' AND program IS NOT NULL
    GROUP BY program, appliance_id
)
SELECT program, count(*) FILTER ('offered' IN uses) AS n_offering,
       count(*) FILTER ('SelectedProgram' IN uses) AS n_selecting,
       count(*) FILTER ('ActiveProgram' IN uses) AS n_running,
       count(*) FILTER ('offered' IN uses AND 'ActiveProgram' NOT IN uses) AS n_never_run,
       count(*) FILTER ('ActiveProgram' IN uses AND 'offered' NOT IN uses) AS n_unlisted
FROM uses
GROUP BY ALL
