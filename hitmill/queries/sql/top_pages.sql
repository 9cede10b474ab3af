SELECT idsite, week, CAST(row_number() OVER (PARTITION BY idsite, week ORDER BY views DESC, visitors DESC,
    page) AS INT) AS place,
    page, views, visitors
FROM (
    SELECT idsite, week, page, count(*) AS views, count(DISTINCT visitor) AS visitors
    FROM ${shared/typed_hits}
    WHERE instant IS NOT NULL AND status_code < 400
    GROUP BY ALL
)
QUALIFY place <= 20
