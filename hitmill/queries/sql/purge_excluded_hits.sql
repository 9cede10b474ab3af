WITH rules AS (FROM exclusion_rules), agents AS (SELECT ua AS agent FROM tracked_hits), blocked AS (
    WITH address_texts AS (SELECT cip AS text FROM tracked_hits)
    SELECT a.text FROM ${shared/address_bits} a JOIN ${shared/networks} USING (family) WHERE starts_with(bits, prefix)
), marked AS (
    SELECT idsite, day, CASE WHEN ua IN (SELECT agent FROM ${shared/bot_matches}) THEN 'bot' WHEN cip IN (FROM blocked)
        THEN 'address' END AS cause
    FROM ${shared/typed_hits}
)
SELECT idsite, day, count(*) AS hits_before, count(*) FILTER (cause = 'bot') AS removed_bot,
    count(*) FILTER (cause = 'address') AS removed_address, count(*) FILTER (cause IS NULL) AS hits_after
FROM marked
GROUP BY ALL
