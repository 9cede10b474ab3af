WITH states AS MATERIALIZED ${shared/file_states}
SELECT file_id, path, arrived_at, state, found, to_submit, count(batch_no) AS batches,
    count(*) FILTER (first_answer <> 200) AS failed_batches,
        coalesce(sum(n_hits) FILTER (first_answer = 200), 0) AS delivered
FROM states LEFT JOIN ${shared/file_batches} USING (file_id)
GROUP BY ALL
