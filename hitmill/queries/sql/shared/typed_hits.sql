-- tracked_hits with its valid values converted, and with page and page path.
WITH time_texts AS (SELECT cdt AS text FROM tracked_hits)
SELECT tracked_hits.*, instant, seconds, CAST(instant AS DATE) AS day,
    CAST(date_trunc('week', instant) AS DATE) AS week,
    if(regexp_full_match(dimension2, '[1-5]\d\d'), TRY_CAST(dimension2 AS INT), NULL) AS status_code,
    if(regexp_full_match(bw_bytes, '\d{1,12}'), TRY_CAST(bw_bytes AS BIGINT), NULL) AS size,
    if(regexp_full_match(pf_srv, '\d{1,6}\.\d{3}'), TRY_CAST(replace(pf_srv, '.', '') AS BIGINT), NULL) AS ms,
    regexp_extract(url, '^[^?#]*') AS page, regexp_extract(urlref, '^[^?#]*') AS referring_page,
    coalesce(nullif(regexp_extract(page, '(?s)://[^/]*(.*)', 1), ''), '/') AS page_path, {cip: cip, ua: ua} AS visitor
FROM tracked_hits LEFT JOIN ${shared/instants} ON text = cdt
