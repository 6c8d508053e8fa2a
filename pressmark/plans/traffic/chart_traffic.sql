-- uses: chart_slug_targets, distinct_views
SELECT chart_id, count(view_id) AS n_views, count(view_id) FILTER (via = 'redirect') AS n_redirected,
       count(DISTINCT visitor_id) AS n_visitors
FROM charts LEFT JOIN chart_slug_targets USING (chart_id)
LEFT JOIN distinct_views v ON v.slug = 'grapher/' || chart_slug
GROUP BY chart_id
