SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day, count(*) AS files,
    count(*) FILTER (state = 'accepted') AS accepted_files,
        count(*) FILTER (state = 'accepted' AND failed_batches = 0) AS ok_files,
    CAST(sum(if(state = 'accepted', to_submit, 0)) AS BIGINT) AS hits_submitted,
        CAST(sum(delivered) AS BIGINT) AS hits_delivered
FROM ${shared/file_outcomes}
GROUP BY ALL
