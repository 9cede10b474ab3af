WITH seen AS (
    SELECT DISTINCT instant, seconds,
        translate(regexp_replace(http_host, ':\d+$', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz') AS host
    FROM ${shared/typed_requests}
    WHERE instant IS NOT NULL AND host <> ''
)
SELECT host, instant AS gap_start, lead(instant) OVER in_order AS gap_end,
    lead(seconds) OVER in_order - seconds AS gap_seconds
FROM seen
WINDOW in_order AS (PARTITION BY host ORDER BY seconds)
QUALIFY gap_seconds > 3600
