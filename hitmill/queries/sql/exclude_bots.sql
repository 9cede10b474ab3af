SELECT record_id, http_user_agent FROM ${shared/judged_requests} WHERE bot_rule IS NULL
