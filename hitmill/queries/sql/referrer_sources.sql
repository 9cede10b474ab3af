SELECT idsite, channel, source, count(*) AS hits, count(DISTINCT visitor) AS visitors FROM ${shared/referred_hits}
GROUP BY ALL
