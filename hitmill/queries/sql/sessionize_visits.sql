SELECT visit_id, idsite, cip, ua, visit_no, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS hits,
    arg_min(page, place) AS entry_page, arg_max(page, place) AS exit_page
FROM ${shared/visit_hits}
GROUP BY ALL
