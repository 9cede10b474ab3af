SELECT record_id, hit.* FROM ${shared/judged_requests} WHERE verdict = 'kept'
