WITH headers AS (
    SELECT DISTINCT dimension1, string_split(
        translate(replace(dimension1, '%2b', '+'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ','
    ) AS entries
    FROM tracked_hits
), offers AS (
    SELECT dimension1, place, [trim(piece, ' ') FOR piece IN string_split(entry, ';')] AS pieces,
        [piece[3:] FOR piece IN pieces[2:] IF starts_with(piece, 'q=')][1] AS q,
        if(regexp_full_match(q, '\d+(\.\d+)?'), TRY_CAST(q AS DOUBLE), 1) AS weight
    FROM (SELECT dimension1, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM headers)
), preferred AS (
    SELECT dimension1, first(pieces[1] ORDER BY weight DESC, place) AS best
    FROM offers
    WHERE weight > 0 AND contains(pieces[1], '/')
    GROUP BY dimension1
)
SELECT idsite, coalesce(best, 'none') AS media_type, coalesce((status_code // 100) || 'xx', 'other') AS status_class,
    count(*) AS hits, count(*) / sum(count(*)) OVER (PARTITION BY idsite) AS share
FROM ${shared/typed_hits} LEFT JOIN preferred USING (dimension1)
GROUP BY idsite, media_type, status_class
