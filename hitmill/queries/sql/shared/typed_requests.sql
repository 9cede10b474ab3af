-- access_log with its valid values converted, and with the columns that the filter chain expects.
WITH time_texts AS (SELECT time_iso8601 AS text FROM access_log)
SELECT access_log.*, record_id AS subject, 0 AS scope, true AS parsed, CAST([] AS TEXT[]) AS null_keys,
    instant, seconds, CAST(instant AS DATE) AS day,
    if(regexp_full_match(status, '[1-5]\d\d'), TRY_CAST(status AS INT), NULL) AS status_code,
    if(regexp_full_match(bytes_sent, '\d{1,12}'), TRY_CAST(bytes_sent AS BIGINT), NULL) AS size,
    if(regexp_full_match(request_time, '\d{1,6}\.\d{3}'), TRY_CAST(replace(request_time, '.', '') AS BIGINT),
        NULL) AS ms
FROM access_log LEFT JOIN ${shared/instants} ON text = time_iso8601
