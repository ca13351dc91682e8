WITH RECURSIVE drops AS (SELECT * FROM $stored_events WHERE event = 'DISCONNECTED' AND appliance_id <> ''),
links AS (
    SELECT one.appliance_id, other.appliance_id AS partner
    FROM drops AS one
    JOIN drops AS other ON other.ts BETWEEN one.ts - INTERVAL 3 SECONDS AND one.ts + INTERVAL 3 SECONDS
    WHERE one.appliance_id <> other.appliance_id
    GROUP BY ALL
    HAVING count(DISTINCT least(one.ts, other.ts)::DATE) >= 3
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.appliance_id, links.partner FROM reach JOIN links ON links.appliance_id = reach.partner
)
SELECT appliance_id, min(partner) AS group_id, count(*) AS group_size, n_links
FROM reach JOIN (SELECT appliance_id, count(*) AS n_links FROM links GROUP BY ALL) USING (appliance_id)
GROUP BY ALL
