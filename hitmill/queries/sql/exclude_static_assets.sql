SELECT record_id, path FROM ${shared/judged_requests} WHERE extension_rule IS NULL
