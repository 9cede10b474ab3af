-- Every pair of an agent of agents(agent) and a bot rule of `rules` that matches it. DuckDB has no
-- look-around, so a leading (?<!..) or a final (?!..) is judged by counting matches with and without it.
WITH signatures AS (
    SELECT *, regexp_extract(pattern, '^\(\?<!([^)]*)\)', 1) AS not_after,
        regexp_extract(pattern, '\(\?!(.*)\)$', 1) AS not_before,
        replace(regexp_replace(pattern, '^\(\?<![^)]*\)|\(\?!.*\)$', '', 'g'), '\d', '\p{Nd}') AS core
    FROM rules
    WHERE kind = 'bot'
), distinct_signatures AS (
    SELECT DISTINCT pattern, not_after, core, not_before FROM signatures
)
SELECT agent, signatures.*
FROM (SELECT DISTINCT agent FROM agents WHERE agent <> '') JOIN distinct_signatures s ON CASE
    WHEN s.not_after || s.not_before = '' THEN try(regexp_matches(agent, s.core))
    ELSE len(regexp_extract_all(agent, s.core)) > len(regexp_extract_all(agent, s.not_after || s.core || s.not_before))
END
JOIN signatures USING (pattern)
