SELECT appliance_id, event, count(*) AS n FROM event_envelopes GROUP BY ALL
