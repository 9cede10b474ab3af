SELECT receipt_id, r.batch_id, n_hits, count(DISTINCT batch_pos) AS matched_hits, matched_hits >= n_hits AS confirmed
FROM delivery_receipts r
LEFT JOIN tracked_hits h ON r.batch_id = h.batch_id AND received_at BETWEEN sent_at AND sent_at + INTERVAL 300 SECOND
WHERE http_status = 200
GROUP BY receipt_id, r.batch_id, n_hits
