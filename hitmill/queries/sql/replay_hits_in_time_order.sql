WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY idsite ORDER BY instant NULLS LAST, hit_id) - 1 AS place
    FROM ${shared/typed_hits} SEMI JOIN ${remove_resent_hits} USING (hit_id)
)
SELECT idsite, place // 600 AS batch_no, count(*) AS n_hits, arg_min(hit_id, place) AS first_hit_id,
    arg_max(hit_id, place) AS last_hit_id, min(instant) AS first_time, max(instant) AS last_time
FROM numbered
GROUP BY ALL
