-- Every line with its verdict and hit, and whether its file is listed, readable and free of bad lines.
WITH records AS (SELECT *, file_id || ':' || line_no AS subject, 0 AS scope FROM ${shared/parsed_lines}),
    rules AS (SELECT *, 0 AS scope FROM exclusion_rules)
SELECT file_id, line_no, line, verdict, hit, file_id IN (SELECT file_id FROM log_files WHERE readable) AS readable,
    bool_and(verdict NOT IN ('malformed', 'error')) OVER (PARTITION BY file_id) AS sound
FROM ${shared/filter_chain}
