-- The batches of 600 that the accepted files of `states` fill, with the answers to their first three posts.
SELECT b.file_id, b.batch_no, least(600, to_submit - 600 * b.batch_no) AS n_hits,
    coalesce(max(http_status) FILTER (attempt = 1), 200) AS first_answer,
    coalesce(max(http_status) FILTER (attempt = 2), 200) AS second_answer,
    coalesce(max(http_status) FILTER (attempt = 3), 200) AS third_answer
FROM (SELECT file_id, to_submit, unnest(range((to_submit + 599) // 600)) AS batch_no FROM states
    WHERE state = 'accepted') b
LEFT JOIN tracker_replies USING (file_id, batch_no)
GROUP BY ALL
