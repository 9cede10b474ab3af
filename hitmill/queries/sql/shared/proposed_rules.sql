-- The rules after the latest change of each.
WITH edits AS (
    FROM rule_changes QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT rule_id, kind, pattern, 0 AS scope FROM exclusion_rules ANTI JOIN edits USING (rule_id)
UNION ALL
SELECT rule_id, kind, pattern, 0 FROM edits WHERE NOT deleted AND kind IS NOT NULL AND pattern IS NOT NULL
