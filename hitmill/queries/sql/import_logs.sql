SELECT file_id, path, state,
    if(state = 'accepted', COLUMNS(['found', 'filtered', 'submitted', 'batches', 'failed_batches']), NULL),
    ok, bool_and(ok) OVER () AS run_ok
FROM (
    SELECT file_id, path, state, found, found - to_submit AS filtered, to_submit AS submitted, batches, failed_batches,
        state = 'accepted' AND failed_batches = 0 AS ok
    FROM ${shared/file_outcomes}
)
