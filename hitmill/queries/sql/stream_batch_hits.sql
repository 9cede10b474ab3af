-- The places that hits get when each file's lines arrive in order.
SELECT file_id, line_no, place // 600 AS batch_no, CAST(place % 600 + 1 AS INT) AS batch_pos
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS place FROM ${stream_import_hits})
