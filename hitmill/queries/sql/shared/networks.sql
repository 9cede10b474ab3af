-- The valid address rules of `rules`, with the leading bits that an address must have.
WITH address_texts AS (
    SELECT *, split_part(pattern, '/', 1) AS text, string_split(pattern, '/')[2] AS length
    FROM rules
    WHERE kind = 'address' AND regexp_full_match(pattern, '[^/]+(/\d{1,9})?')
)
SELECT address_texts.*, family, left(bits, coalesce(TRY_CAST(length AS INT), 128)) AS prefix
FROM address_texts JOIN ${shared/address_bits} USING (text)
WHERE coalesce(TRY_CAST(length AS INT), 0) <= len(bits)
