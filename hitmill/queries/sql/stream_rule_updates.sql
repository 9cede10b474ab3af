-- Every moment at which the rules change is a scope, with a whole set of rules of its own.
WITH moments AS (
    SELECT changed_at AS rules_as_of, row_number() OVER (ORDER BY changed_at) AS scope
    FROM (SELECT DISTINCT changed_at FROM rule_changes)
), edits AS (
    FROM moments JOIN rule_changes ON changed_at <= rules_as_of
    QUALIFY row_number() OVER (PARTITION BY scope, rule_id ORDER BY changed_at DESC, change_id DESC) = 1
), records AS (
    SELECT r.* EXCLUDE (scope), rules_as_of, coalesce(m.scope, 0) AS scope
    FROM ${shared/typed_requests} r ASOF LEFT JOIN moments m ON received_at >= rules_as_of
), rules AS (
    SELECT rule_id, kind, pattern, scope
    FROM (FROM exclusion_rules, (SELECT DISTINCT scope FROM records)) ANTI JOIN edits USING (scope, rule_id)
    UNION ALL
    SELECT rule_id, kind, pattern, scope FROM edits WHERE NOT deleted AND kind IS NOT NULL AND pattern IS NOT NULL
)
SELECT record_id, verdict, CASE verdict
    WHEN 'path' THEN path_rule WHEN 'extension' THEN extension_rule
    WHEN 'bot' THEN bot_rule WHEN 'address' THEN address_rule
END AS rule_id, rules_as_of
FROM ${shared/filter_chain}
