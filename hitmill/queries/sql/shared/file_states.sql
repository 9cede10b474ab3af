SELECT f.file_id, f.path, f.arrived_at,
    CASE WHEN NOT f.readable THEN 'unreadable' WHEN NOT bool_and(sound) THEN 'rejected' ELSE 'accepted' END AS state,
    count(verdict) AS found, count(*) FILTER (verdict = 'kept') AS to_submit,
    count(*) FILTER (verdict = 'path') AS by_path, count(*) FILTER (verdict = 'extension') AS by_extension,
    count(*) FILTER (verdict = 'bot') AS by_bot, count(*) FILTER (verdict = 'address') AS by_address,
    count(*) FILTER (verdict = 'malformed') AS malformed_lines, count(*) FILTER (verdict = 'error') AS error_lines,
    min(line_no) FILTER (verdict IN ('malformed', 'error')) AS first_bad_line,
    max(line_no) FILTER (verdict = 'kept') AS last_kept_line
FROM log_files f LEFT JOIN ${shared/judged_lines} l ON f.file_id = l.file_id AND l.readable
GROUP BY f.file_id, f.path, f.arrived_at, f.readable
