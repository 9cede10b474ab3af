WITH sections AS (
    SELECT idsite, split_part(page_path, '/', 2) AS section, count(*) AS hits, list(ms ORDER BY ms) AS times,
        avg(ms) AS mean_ms
    FROM ${shared/typed_hits}
    WHERE ms IS NOT NULL
    GROUP BY ALL
)
SELECT idsite, section, hits, times[(50 * hits + 99) // 100] AS p50_ms, times[(95 * hits + 99) // 100] AS p95_ms,
    times[(99 * hits + 99) // 100] AS p99_ms, times[-1] AS max_ms, mean_ms
FROM sections
