-- uses: live_slugs, distinct_views
WITH former AS (
    (SELECT 'grapher/' || slug AS slug FROM slug_redirects WHERE kind = 'chart'
     EXCEPT SELECT 'grapher/' || slug FROM charts)
    UNION
    (SELECT slug FROM slug_redirects WHERE kind = 'post' AND NOT starts_with(slug, 'grapher/')
     EXCEPT SELECT slug FROM live_slugs))
SELECT slug, count(view_id) AS n_views, max(viewed_at) AS last_viewed_at
FROM former LEFT JOIN distinct_views USING (slug) GROUP BY slug
