WITH states AS MATERIALIZED ${shared/file_states}, counted AS (
    SELECT file_id, arrived_at, line_no, line, row_number() OVER (PARTITION BY file_id, line ORDER BY line_no) AS n
    FROM ${shared/judged_lines} JOIN states USING (file_id)
    WHERE state = 'accepted' AND verdict = 'kept'
), new_lines AS (
    FROM counted QUALIFY row_number() OVER (PARTITION BY line, n ORDER BY arrived_at, file_id) = 1
), per_file AS (
    SELECT file_id, state, to_submit, if(state = 'accepted', count(line_no), NULL) AS new_hits,
        min(line_no) AS first_new_line
    FROM states LEFT JOIN new_lines USING (file_id)
    GROUP BY file_id, state, to_submit
)
SELECT file_id, state, to_submit - new_hits AS known_hits, new_hits, (new_hits + 599) // 600 AS batches, first_new_line
FROM per_file
