WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY src) AS share FROM ${shared/page_links}
), scores(step, page, score) AS (
    SELECT 0, page, 1 / count(*) OVER () FROM (SELECT DISTINCT page FROM ${shared/typed_hits})
    UNION ALL
    SELECT step + 1, page, (0.15 + 0.85 * sum(if(page IN (SELECT src FROM links), 0, score)) OVER ()) / count(*) OVER ()
        + 0.85 * coalesce(received, 0)
    FROM scores LEFT JOIN (
        SELECT dst, sum(score * share) AS received FROM scores JOIN links ON src = page GROUP BY dst
    ) ON dst = page
    WHERE step < 20
)
SELECT page, score, (SELECT count(*) FROM links WHERE dst = page) AS in_links FROM scores WHERE step = 20
