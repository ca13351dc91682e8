SELECT feed_id, file_name, count(*) AS n_lines,
       count(*) FILTER (status IN ('blank', 'no_timestamp')) AS n_skipped,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'ok') AS n_read,
       count(*) FILTER (status = 'ok' AND is_first IS NULL) AS n_rejected,
       count(*) FILTER (NOT is_first) AS n_duplicate,
       count(*) FILTER (is_first) AS n_added
FROM $decoded_lines LEFT JOIN $accepted_events ON origin = 'archive' AND seq = line_id
GROUP BY ALL
