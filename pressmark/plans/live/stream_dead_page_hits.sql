-- uses: distinct_views, live_slugs
SELECT slug, count(*) AS n_views, min(viewed_at) AS first_viewed_at, max(viewed_at) AS last_viewed_at
FROM distinct_views
WHERE slug IS NOT NULL AND CASE WHEN starts_with(slug, 'grapher/')
    THEN slug[9:] IN (SELECT slug FROM charts UNION SELECT slug FROM slug_redirects WHERE kind = 'chart')
    ELSE slug IN (SELECT slug FROM live_slugs UNION SELECT slug FROM slug_redirects WHERE kind = 'post') END IS NOT TRUE
GROUP BY slug
