WITH taken AS MATERIALIZED (FROM ${shared/referred_hits} WHERE instant IS NOT NULL)
SELECT d.hit_id, d.idsite, t.hit_id AS touch_hit_id, t.source, d.seconds - t.seconds AS lag_seconds
FROM (FROM taken WHERE starts_with(page_path, '/download/')) d
LEFT JOIN (FROM taken WHERE channel = 'external') t
    ON d.idsite = t.idsite AND d.cip IS NOT DISTINCT FROM t.cip AND d.ua IS NOT DISTINCT FROM t.ua
    AND (t.seconds, t.hit_id) <= (d.seconds, d.hit_id) AND d.seconds - t.seconds <= 604800
QUALIFY row_number() OVER (PARTITION BY d.hit_id ORDER BY t.seconds DESC, t.hit_id DESC) = 1
