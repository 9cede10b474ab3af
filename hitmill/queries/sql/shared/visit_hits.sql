WITH steps AS (SELECT *, {site: idsite, visitor: visitor} AS owner, hit_id AS step_id FROM ${shared/typed_hits})
SELECT *, first(hit_id) OVER visit AS visit_id, first(week) OVER visit AS visit_week,
    lead(page) OVER visit AS next_page, lead(seconds) OVER visit - seconds AS stay
FROM ${shared/visit_numbers}
WINDOW visit AS (PARTITION BY owner, visit_no ORDER BY place)
