SELECT batch_id, batch_pos, hit_id, received_at AT TIME ZONE 'UTC' AS received_at, url, cdt,
    count(*) OVER place AS copies
FROM tracked_hits
WINDOW place AS (PARTITION BY batch_id, batch_pos)
QUALIFY row_number() OVER (place ORDER BY tracked_hits.received_at, hit_id) = 1
