SELECT idsite, page, count(*) AS views, count(*) FILTER (hit_id = visit_id) AS entries,
    count(*) FILTER (stay IS NULL) AS exits,
    count(*) FILTER (hit_id = visit_id AND stay IS NULL) AS bounces, avg(stay) AS mean_seconds
FROM ${shared/visit_hits}
GROUP BY ALL
