WITH taken AS MATERIALIZED (FROM ${shared/typed_hits} WHERE instant IS NOT NULL), missing AS (
    SELECT idsite, page, if(urlref IN ('', '-'), NULL, referring_page) AS referrer_page, count(*) AS hits,
        min(instant) AS first_seen, max(instant) AS last_seen
    FROM taken
    WHERE dimension2 IN ('404', '410')
    GROUP BY ALL
)
SELECT *, EXISTS (FROM taken t WHERE t.idsite = m.idsite AND t.page = m.page AND dimension2 = '200'
    AND instant > last_seen) AS recovered
FROM missing m
