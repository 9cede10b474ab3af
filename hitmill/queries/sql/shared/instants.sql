-- The valid times among time_texts(text), with their instant as a UTC timestamp and in epoch seconds.
SELECT *, CAST(epoch(instant) AS BIGINT) AS seconds
FROM (
    SELECT DISTINCT text, TRY_CAST(text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS instant
    FROM time_texts
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
        AND NOT starts_with(text, '0000')
)
WHERE instant IS NOT NULL
