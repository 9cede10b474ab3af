WITH dropped AS MATERIALIZED (FROM ${shared/judged_requests} WHERE verdict = 'extension'), unsound AS (
    SELECT path, arg_max(pattern, len(pattern)) AS suffix
    FROM dropped JOIN exclusion_rules ON kind = 'extension' AND ends_with(path, pattern)
    GROUP BY path
    HAVING NOT bool_or(starts_with(pattern, '.') OR ends_with(path, '.' || pattern))
), otherwise AS (
    WITH records AS ${shared/typed_requests},
        rules AS (SELECT *, 0 AS scope FROM exclusion_rules WHERE kind <> 'extension')
    SELECT record_id, verdict = 'kept' AS lost FROM ${shared/filter_chain}
)
SELECT path, suffix, count(*) AS requests, count(*) FILTER (lost) AS lost_hits
FROM dropped JOIN unsound USING (path) JOIN otherwise USING (record_id)
GROUP BY ALL
