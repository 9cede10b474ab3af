-- The rows of steps(owner, seconds, step_id) with the number of their visit and their place in the owner's order.
SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800) OVER in_order AS visit_no, row_number() OVER in_order AS place
FROM (SELECT *, seconds - lag(seconds) OVER (PARTITION BY owner ORDER BY seconds, step_id) AS pause FROM steps
    WHERE seconds IS NOT NULL)
WINDOW in_order AS (PARTITION BY owner ORDER BY seconds, step_id)
