SELECT date_trunc('hour', instant) AS hour_start, verdict,
    count(*) FILTER (epoch_us(received_at) <= (seconds + 7200) * 1000000) AS on_time, count(*) - on_time AS late,
    CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM ${shared/judged_requests}
WHERE instant IS NOT NULL
GROUP BY hour_start, verdict
