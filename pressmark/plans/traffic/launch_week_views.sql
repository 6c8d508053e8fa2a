-- uses: distinct_views
SELECT gdoc_id, count(view_id) FILTER (v.slug = d.slug) AS own_views, count(view_id) AS site_views,
       own_views / nullif(site_views, 0) AS share
FROM posts_gdocs d LEFT JOIN distinct_views v ON viewed_at >= published_at
  AND viewed_at < published_at + INTERVAL 168 HOUR
WHERE published AND published_at IS NOT NULL GROUP BY gdoc_id
