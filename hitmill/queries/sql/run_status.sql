WITH sent AS (
    SELECT run_id, source_file, batch_id, count(*) AS tries, max(n_hits) AS size,
        count(*) FILTER (http_status = 200) > 0 AS delivered
    FROM (SELECT DISTINCT * FROM delivery_receipts)
    GROUP BY ALL
)
SELECT run_id, source_file, CAST(sum(tries) AS BIGINT) AS posts, count(*) AS batches,
    count(*) FILTER (NOT delivered) AS failed_batches, CAST(sum(size) AS BIGINT) AS hits_submitted,
    CAST(sum(if(delivered, size, 0)) AS BIGINT) AS hits_delivered, bool_and(delivered) AS file_ok,
    bool_and(bool_and(delivered)) OVER (PARTITION BY run_id) AS run_ok
FROM sent
GROUP BY run_id, source_file
