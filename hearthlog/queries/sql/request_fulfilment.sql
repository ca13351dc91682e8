SELECT DISTINCT ON (due.appliance_id, kind, due.ts, due.event)
       due.appliance_id, kind, due.ts, due.event, response_id, coalesce(status, 'missing') AS outcome,
       (epoch_us(answer.ts) - epoch_us(due.ts)) / 1e6 AS latency_seconds
FROM $watch_follow_up_requests AS due
LEFT JOIN $wrapped_responses AS answer
       ON answer.appliance_id = due.appliance_id AND request = upper(replace(kind, '_', '-'))
      AND answer.ts BETWEEN due.ts AND due.ts + INTERVAL 120 SECONDS
ORDER BY answer.ts, response_id
