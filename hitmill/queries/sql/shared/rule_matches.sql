-- Every pair of a row of subjects(subject, scope, request parts) and a rule of that scope in `rules` that matches it.
WITH agents AS (SELECT http_user_agent AS agent FROM subjects)
SELECT subject, kind, rule_id FROM subjects JOIN rules USING (scope) WHERE kind = 'path' AND uri GLOB pattern
UNION ALL
SELECT subject, kind, rule_id FROM subjects JOIN rules USING (scope) WHERE kind = 'extension'
    AND ends_with(path, pattern)
UNION ALL
SELECT subject, kind, rule_id FROM subjects s JOIN ${shared/bot_matches} b ON s.scope = b.scope
    AND agent = http_user_agent
UNION ALL
SELECT subject, kind, rule_id FROM subjects JOIN ${shared/networks} USING (scope, family)
WHERE starts_with(bits, prefix)
