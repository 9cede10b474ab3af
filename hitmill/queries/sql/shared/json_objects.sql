-- The lines that are one strict JSON object. DuckDB also accepts trailing commas, NaN and Infinity.
SELECT file_id, line_no, text
FROM (SELECT *, replace(line, '\x', '\u00') AS text FROM log_lines)
WHERE json_valid(text) AND regexp_matches(text, '^\s*\{')
    AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
