WITH requests AS MATERIALIZED ${shared/judged_requests}, views AS (
    SELECT record_id, client_ip, http_user_agent, hit.url AS url, seconds, size FROM requests WHERE verdict = 'kept'
), credited AS (
    SELECT a.size, v.record_id AS view_id
    FROM (FROM requests WHERE verdict = 'extension') a
    LEFT JOIN views v ON v.url = a.http_referer AND v.client_ip IS NOT DISTINCT FROM a.client_ip
        AND v.http_user_agent IS NOT DISTINCT FROM a.http_user_agent AND v.seconds BETWEEN a.seconds - 30 AND a.seconds
    QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY v.seconds DESC, v.record_id DESC) = 1
), loads AS (
    SELECT view_id, count(*) AS assets, sum(size) AS asset_bytes FROM credited GROUP BY view_id
)
SELECT regexp_extract(url, '^[^?#]*') AS page, count(record_id) AS views,
    count(record_id) FILTER (view_id IS NULL) AS bare_views, CAST(coalesce(sum(assets), 0) AS BIGINT) AS assets,
    CAST(coalesce(sum(size), 0) AS BIGINT) AS view_bytes, CAST(coalesce(sum(asset_bytes), 0) AS BIGINT) AS asset_bytes
FROM views FULL JOIN loads ON record_id = view_id
GROUP BY page
