WITH counts AS MATERIALIZED (
    SELECT idsite, date_trunc('hour', instant) AS hour_start, count(*) AS n FROM ${shared/typed_hits}
    WHERE instant IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT idsite, unnest(generate_series((SELECT min(hour_start) FROM counts), (SELECT max(hour_start) FROM counts),
        INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT idsite FROM counts)
), hours AS (
    SELECT idsite, hour_start, coalesce(n, 0) AS hits, list(coalesce(n, 0)) OVER (
        PARTITION BY idsite, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM calendar LEFT JOIN counts USING (idsite, hour_start)
)
SELECT idsite, hour_start, hits, list_sort(earlier)[4] AS baseline, if(hits > baseline, 'spike', 'drop') AS direction
FROM hours
WHERE len(earlier) = 7 AND abs(hits - baseline) >= 10 AND (hits >= 3 * baseline OR 3 * hits <= baseline)
