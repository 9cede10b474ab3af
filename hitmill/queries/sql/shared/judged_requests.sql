WITH records AS ${shared/typed_requests}, rules AS (SELECT *, 0 AS scope FROM exclusion_rules)
FROM ${shared/filter_chain}
