SELECT batch_id, CAST(max(n_hits) AS BIGINT) AS sent_hits, count(*) FILTER (http_status = 200) > 0 AS acknowledged,
    count(batch_pos) AS stored_rows, count(DISTINCT batch_pos) AS stored_hits, CASE
        WHEN sent_hits IS NULL THEN 'unrecorded' WHEN stored_rows = 0 THEN 'missing' WHEN stored_hits < sent_hits
            THEN 'partial'
        WHEN stored_rows > sent_hits THEN 'surplus' ELSE 'complete'
    END AS finding
FROM (FROM delivery_receipts UNION ALL BY NAME FROM tracked_hits)
GROUP BY batch_id
