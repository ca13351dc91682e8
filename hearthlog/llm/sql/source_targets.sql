WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS size FROM corpus
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    -- What a unit of weight gets if the sources that fill sooner are full. The greatest of these is the true level.
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER sooner - source_size))
        / (sum(weight) OVER () - sum(weight) OVER sooner + weight) AS level
    FROM sources WINDOW sooner AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
