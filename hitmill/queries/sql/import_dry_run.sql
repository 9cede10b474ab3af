SELECT file_id, state, if(state = 'accepted', COLUMNS(* EXCLUDE (file_id, state)), NULL),
    state = 'accepted' AS ok, bool_and(state = 'accepted') OVER () AS run_ok
FROM (SELECT file_id, state, found, by_path, by_extension, by_bot, by_address, to_submit FROM ${shared/file_states})
