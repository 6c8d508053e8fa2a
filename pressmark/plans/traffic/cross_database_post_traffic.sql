-- uses: posts_unified, distinct_views
SELECT wordpress_id, gdoc_id, slug, title, count(view_id) AS n_views, count(DISTINCT visitor_id) AS n_visitors,
       max(viewed_at) AS last_viewed_at
FROM posts_unified LEFT JOIN distinct_views USING (slug) GROUP BY ALL
