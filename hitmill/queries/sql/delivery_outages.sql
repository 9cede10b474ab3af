WITH posts AS (
    SELECT DISTINCT receipt_id, batch_id, http_status, sent_at AT TIME ZONE 'UTC' AS sent, http_status IS DISTINCT
    FROM 200 AS failed
    FROM delivery_receipts
), streaks AS (
    SELECT *, lead(sent) OVER in_order AS next_sent,
        row_number() OVER in_order - row_number() OVER (PARTITION BY failed ORDER BY sent, receipt_id) AS streak
    FROM posts
    WINDOW in_order AS (ORDER BY sent, receipt_id)
)
SELECT first(receipt_id ORDER BY sent, receipt_id) AS first_receipt_id, min(sent) AS started_at, max(sent) AS ended_at,
    count(*) AS failed_posts, count(*) - count(http_status) AS unanswered_posts, count(DISTINCT batch_id) AS batches,
    last(next_sent ORDER BY sent, receipt_id) AS recovered_at
FROM streaks
WHERE failed
GROUP BY streak
HAVING count(*) >= 2
