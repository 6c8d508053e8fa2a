-- uses: live_slugs
SELECT 'address' AS kind, slug AS text FROM live_slugs WHERE NOT starts_with(slug, 'grapher/')
UNION SELECT 'address', 'grapher/' || slug FROM charts
