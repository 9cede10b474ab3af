WITH active AS (
    SELECT DISTINCT idsite, visitor, week, min(week) OVER (PARTITION BY idsite, visitor) AS cohort_week
    FROM ${shared/typed_hits}
    WHERE instant IS NOT NULL
), cohorts AS (
    SELECT idsite, cohort_week, count(DISTINCT visitor) AS cohort_size FROM active GROUP BY ALL
)
SELECT idsite, cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, count(*) AS visitors, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (idsite, cohort_week)
GROUP BY idsite, cohort_week, week, cohort_size
