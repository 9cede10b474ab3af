-- The last value of each top-level key of each parsable line.
WITH objects AS MATERIALIZED ${shared/json_objects}
SELECT file_id, line_no, key, member.type, member.value ->> '$' AS value
FROM objects, json_each(text) AS member
QUALIFY member.id = max(member.id) OVER (PARTITION BY file_id, line_no, key)
