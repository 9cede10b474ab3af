WITH subjects AS MATERIALIZED ${shared/located_requests}, rules AS (SELECT *, 0 AS scope FROM exclusion_rules),
    pairs AS (
    SELECT rule_id, subject, instant, count(*) OVER (PARTITION BY subject) AS rivals
    FROM ${shared/rule_matches} JOIN subjects USING (subject)
)
SELECT rule_id, kind, count(subject) AS matches, count(*) FILTER (rivals = 1) AS sole_matches,
    max(instant) AS last_match
FROM exclusion_rules LEFT JOIN pairs USING (rule_id)
GROUP BY ALL
