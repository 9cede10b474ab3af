SELECT * EXCLUDE (line, null_keys) FROM ${shared/parsed_lines}
