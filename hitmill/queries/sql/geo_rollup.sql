WITH placed AS (
    SELECT idsite, visitor, coalesce(nullif(country, ''), 'unknown') AS country,
        coalesce(nullif(city, ''), 'unknown') AS city,
        TRY_CAST(lat AS DOUBLE) AS north, TRY_CAST(long AS DOUBLE) AS east,
        regexp_full_match(lat || ' ' || long, '-?\d+(\.\d+)? -?\d+(\.\d+)?') AND abs(north) <= 90
            AND abs(east) <= 180 AS located
    FROM ${shared/typed_hits}
)
SELECT idsite, CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'site' END AS level, country,
    city,
    count(*) AS hits, count(DISTINCT visitor) AS visitors,
    if(grouping(city) = 0, avg(north) FILTER (located), NULL) AS latitude,
    if(grouping(city) = 0, avg(east) FILTER (located), NULL) AS longitude
FROM placed
GROUP BY idsite, ROLLUP (country, city)
