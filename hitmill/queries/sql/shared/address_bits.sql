-- The valid addresses among address_texts(text), with their family and their value as 0s and 1s.
WITH spellings AS (
    SELECT DISTINCT text, regexp_extract(text, '[^:]*$') AS tail FROM address_texts
), dotted AS (
    SELECT *, CASE WHEN regexp_full_match(tail,
        '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)')
        THEN array_to_string([lpad(hex(TRY_CAST(octet AS INT)), 2, '0') FOR octet IN string_split(tail, '.')], '')
    END AS tail_hex
    FROM spellings
), hex_only AS (
    SELECT text, if(contains(text, ':'), 8, 2) AS wanted, string_split(
        coalesce(regexp_replace(text, '[^:]*$', '') || tail_hex[1:4] || ':' || tail_hex[5:8], text), '::'
    ) AS halves
    FROM dotted
), grouped AS (
    SELECT *, if(halves[1] = '', [], string_split(halves[1], ':')) AS head,
        if(coalesce(halves[2], '') = '', [], string_split(halves[2], ':')) AS rest
    FROM hex_only
)
SELECT text, if(wanted = 8, 6, 4) AS family,
    [lower(lpad(part, 4, '0')) FOR part IN head || ['0' FOR n IN range(wanted - len(head || rest))] || rest] AS parts,
    array_to_string([lpad(bin(TRY_CAST('0x' || part AS INT)), 16, '0') FOR part IN parts], '') AS bits
FROM grouped
WHERE CASE len(halves) WHEN 1 THEN len(head) = wanted WHEN 2 THEN len(head || rest) < wanted END
    AND len([part FOR part IN head || rest IF NOT regexp_full_match(part, '[0-9A-Fa-f]{1,4}')]) = 0
