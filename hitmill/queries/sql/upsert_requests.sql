SELECT record_id, request_id, status, bytes_sent, count(*) OVER request AS copies,
    min(received_at) OVER request AT TIME ZONE 'UTC' AS first_received_at
FROM access_log
WINDOW request AS (PARTITION BY request_id, if(request_id NOT IN ('', '-'), NULL, record_id))
QUALIFY row_number() OVER (request ORDER BY received_at DESC, record_id DESC) = 1
