WITH states AS ${shared/file_states}
SELECT file_id, batch_no, n_hits, first_answer AS http_status, first_answer = 200 AS ok,
    CAST(sum(n_hits) OVER (PARTITION BY file_id ORDER BY batch_no) AS BIGINT) AS submitted_so_far
FROM ${shared/file_batches}
