SELECT feed_id, event, status, error_key, count(*) AS n_responses, count(DISTINCT appliance_id) AS n_appliances,
       count(*) / sum(count(*)) OVER (PARTITION BY feed_id, event) AS share
FROM $wrapped_responses
GROUP BY feed_id, event, status, error_key
