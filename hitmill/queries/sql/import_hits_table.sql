WITH hits AS MATERIALIZED (FROM ${shared/judged_lines} WHERE readable AND sound AND verdict = 'kept'),
    time_texts AS (SELECT hit.cdt AS text FROM hits)
SELECT file_id, line_no, CAST(instant AS DATE) AS day, hit.*
FROM hits LEFT JOIN ${shared/instants} ON text = hit.cdt
