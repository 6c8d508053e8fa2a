SELECT slug, title, post_type, NULL::BIGINT AS wordpress_id, gdoc_id FROM posts_gdocs WHERE published
UNION ALL
SELECT slug, title,
       CASE legacy_kind WHEN 'entry' THEN 'linear-topic-page' WHEN 'about' THEN 'about-page' ELSE 'article' END,
       post_id, NULL
FROM posts
WHERE published AND NOT EXISTS (SELECT 1 FROM posts_gdocs d WHERE d.published AND d.slug = posts.slug)
