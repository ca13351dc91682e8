WITH split AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM corpus
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), found AS (
    SELECT doc_id, place,
        CASE word || ' ' || lead(word) OVER ahead
            WHEN 'gnu general' THEN if(lead(word, 2) OVER ahead = 'public' AND lead(word, 3) OVER ahead = 'license', 'gpl', NULL)
            WHEN 'apache license' THEN 'apache'
            WHEN 'cc by' THEN 'cc-by'
            WHEN 'mit license' THEN 'mit'
        END AS label
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id
