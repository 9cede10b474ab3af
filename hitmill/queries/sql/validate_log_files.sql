SELECT file_id, state, malformed_lines, error_lines, first_bad_line FROM ${shared/file_states}
