WITH prefixes AS (
    SELECT idsite, size, [left(page_path, n) FOR n IN range(1, len(page_path) + 1) IF page_path[n] = '/'] AS folders
    FROM ${shared/typed_hits}
    WHERE size IS NOT NULL
)
SELECT idsite, folder, CAST(len(string_split(folder, '/')) - 2 AS INT) AS depth, count(*) AS hits,
    CAST(sum(size) AS BIGINT) AS bytes, CAST(sum(if(folder = own_folder, size, 0)) AS BIGINT) AS own_bytes
FROM (SELECT idsite, size, folders[-1] AS own_folder, unnest(folders) AS folder FROM prefixes)
GROUP BY idsite, folder
