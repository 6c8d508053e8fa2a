-- uses: live_slugs
SELECT 'variable' AS kind, variable_name AS text FROM variables
UNION SELECT 'post', slug FROM live_slugs UNION SELECT 'chart', slug FROM charts
