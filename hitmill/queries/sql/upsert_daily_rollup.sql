SELECT idsite, day, count(*) AS hits, count(DISTINCT visitor) AS visitors,
    count(*) FILTER (status_code >= 400) AS errors,
    CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM ${shared/typed_hits}
GROUP BY ALL
