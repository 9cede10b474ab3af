WITH stories AS (
    SELECT idsite, visit_week AS week, visit_id, string_agg(CASE
        WHEN page_path = '/search' THEN 's' WHEN starts_with(page_path, '/records/') THEN 'v'
        WHEN starts_with(page_path, '/download/') THEN 'd' ELSE ''
    END, '' ORDER BY place) AS story
    FROM ${shared/visit_hits}
    GROUP BY idsite, visit_week, visit_id
)
SELECT idsite, week, count(*) AS visits, count(*) FILTER (story LIKE '%s%') AS searched,
    count(*) FILTER (story LIKE '%s%v%') AS viewed, count(*) FILTER (story LIKE '%s%v%d%') AS downloaded
FROM stories
GROUP BY ALL
