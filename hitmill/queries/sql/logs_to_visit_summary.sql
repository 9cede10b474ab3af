WITH kept AS MATERIALIZED (SELECT DISTINCT line, hit.* FROM ${shared/judged_lines} WHERE readable AND sound
    AND verdict = 'kept'),
    time_texts AS (SELECT cdt AS text FROM kept),
    steps AS (SELECT {cip: cip, ua: ua} AS owner, line AS step_id, instant, seconds FROM kept JOIN ${shared/instants}
        ON text = cdt)
SELECT day, count(*) AS visits, count(DISTINCT owner) AS visitors, CAST(sum(size) AS BIGINT) AS hits,
    count(*) FILTER (size = 1) AS bounces, avg(duration) AS mean_seconds
FROM (
    SELECT owner, CAST(min(instant) AS DATE) AS day, count(*) AS size, max(seconds) - min(seconds) AS duration
    FROM ${shared/visit_numbers}
    GROUP BY owner, visit_no
)
GROUP BY day
