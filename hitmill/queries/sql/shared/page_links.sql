WITH hits AS MATERIALIZED ${shared/typed_hits}
SELECT referring_page AS src, page AS dst, count(*) AS weight
FROM hits
WHERE referring_page <> page AND referring_page IN (SELECT page FROM hits)
GROUP BY ALL
