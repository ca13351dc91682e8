-- Each candidate points to the one that would be kept after it, and the pointers are followed from the first.
WITH RECURSIVE placed AS (
    SELECT *, row_number() OVER (PARTITION BY origin, appliance_id, kind ORDER BY ts, event) AS place
    FROM $all_candidates
),
linked AS MATERIALIZED (
    SELECT *,
           least(
               min(place) FILTER (forced) OVER (clock ORDER BY place ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
               max(place) OVER (clock ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 299999999 FOLLOWING) + 1
           ) AS next_place
    FROM placed
    WINDOW clock AS (PARTITION BY origin, appliance_id, kind)
),
kept AS (
    SELECT * FROM linked WHERE place = 1
    UNION ALL
    SELECT linked.* FROM kept JOIN linked USING (origin, appliance_id, kind) WHERE linked.place = kept.next_place
)
SELECT * FROM kept
