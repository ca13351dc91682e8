SELECT DISTINCT ON (appliance_id) appliance_id, appliance_type, feed_id, listed_at
FROM $listed_appliances
WHERE is_current
ORDER BY received_at DESC, listing_id DESC
