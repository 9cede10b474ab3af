SELECT path, count(*) AS versions, max(file_id) FILTER (is_current) AS current_file_id,
    coalesce(max(to_submit) FILTER (is_current), 0) AS n_hits, max(last_kept_line) FILTER (is_current) AS last_line
FROM (
    SELECT *, state = 'accepted'
        AND row_number() OVER (PARTITION BY path, state ORDER BY arrived_at DESC, file_id DESC) = 1 AS is_current
    FROM ${shared/file_states}
)
GROUP BY path
