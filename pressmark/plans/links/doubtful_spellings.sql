-- uses: broken_internal_links
SELECT 'variable' AS kind, variable_name AS text FROM variables WHERE text IS NOT NULL
UNION SELECT target_kind, regexp_replace(target, '^grapher/', '') FROM broken_internal_links WHERE NOT has_redirect
