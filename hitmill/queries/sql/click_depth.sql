WITH RECURSIVE nodes AS MATERIALIZED (SELECT DISTINCT page, page_path FROM ${shared/typed_hits}),
    links AS MATERIALIZED ${shared/page_links},
    reached(page, depth, home_page) USING KEY (page) AS (
        SELECT page, 0, page FROM nodes WHERE page_path = '/'
        UNION ALL
        SELECT dst, min(depth) + 1, min(home_page)
        FROM reached JOIN links ON src = page
        WHERE dst NOT IN (SELECT page FROM recurring.reached)
        GROUP BY dst
    )
SELECT page, depth, home_page FROM nodes LEFT JOIN reached USING (page)
