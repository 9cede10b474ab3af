SELECT file_id, line_no, verdict,
    CASE WHEN verdict = 'kept' THEN 'hits' WHEN verdict IN ('malformed', 'error') THEN 'quarantine'
        ELSE 'dropped' END AS destination,
    if(destination = 'hits', hit.url, NULL) AS url, if(destination = 'hits', hit.cip, NULL) AS cip,
    if(destination = 'quarantine', line, NULL) AS raw_line
FROM ${shared/judged_lines}
WHERE readable
