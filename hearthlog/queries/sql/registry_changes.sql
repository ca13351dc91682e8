WITH compared AS (
    SELECT feed_id, listing_no, appliance_id, earlier.appliance_type AS old_type, later.appliance_type AS new_type
    FROM (SELECT * REPLACE (listing_no + 1 AS listing_no) FROM $listed_appliances) AS earlier
    FULL JOIN $listed_appliances AS later USING (feed_id, listing_no, appliance_id)
)
SELECT listing_id, appliance_id, feed_id, listed_at AS changed_at,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change_type,
       old_type, new_type
FROM compared JOIN $valid_listings USING (feed_id, listing_no)
WHERE old_type IS DISTINCT FROM new_type
