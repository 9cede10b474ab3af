SELECT file_id, line_no, hit.* FROM ${shared/judged_lines} WHERE verdict = 'kept'
