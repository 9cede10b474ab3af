WITH states AS ${shared/file_states}
SELECT file_id, batch_no, n_hits,
    CAST(CASE 200 WHEN first_answer THEN 1 WHEN second_answer THEN 2 ELSE 3 END AS BIGINT) AS attempts,
    [first_answer, second_answer, third_answer][attempts] AS last_status, last_status = 200 AS delivered
FROM ${shared/file_batches}
