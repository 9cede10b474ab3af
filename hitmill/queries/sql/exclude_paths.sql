SELECT record_id, uri FROM ${shared/judged_requests} WHERE path_rule IS NULL
