WITH hosts AS (
    SELECT *, [
        regexp_replace(translate(regexp_replace(regexp_replace(
            regexp_extract(address, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '(?s)^.*@', ''), ':\d+$', ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^www\.', '')
        FOR address IN [urlref, url]
    ] AS host
    FROM ${shared/typed_hits}
)
SELECT *, CASE
    WHEN coalesce(urlref, '') IN ('', '-') THEN 'direct' WHEN host[1] = '' THEN 'invalid'
    WHEN host[1] = host[2] THEN 'internal' ELSE 'external'
END AS channel, if(channel = 'external', host[1], NULL) AS source
FROM hosts
