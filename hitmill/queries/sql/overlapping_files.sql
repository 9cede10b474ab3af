SELECT file_id, origin_file_id, count(*) AS shared_lines, min(line_no) AS first_line, max(line_no) AS last_line,
    count(*) / max(file_lines) AS share
FROM (
    SELECT *, min(file_id) OVER (PARTITION BY line) AS origin_file_id,
        count(*) OVER (PARTITION BY file_id) AS file_lines
    FROM log_lines
    WHERE line <> ''
)
WHERE file_id <> origin_file_id
GROUP BY ALL
