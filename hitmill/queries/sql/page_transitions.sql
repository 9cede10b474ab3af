SELECT idsite, page AS from_page, next_page AS to_page, count(*) AS moves, count(DISTINCT visit_id) AS visits,
    count(*) / sum(count(*)) OVER (PARTITION BY idsite, page) AS share
FROM ${shared/visit_hits}
WHERE page <> next_page
GROUP BY idsite, page, next_page
