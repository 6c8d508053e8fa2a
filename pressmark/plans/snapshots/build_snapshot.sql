-- uses: post_links, post_charts, posts_unified, charts_broken_origin_url
SELECT 'posts' AS table_name, count(*) AS n_rows FROM posts
UNION ALL SELECT 'posts_gdocs', count(*) FROM posts_gdocs
UNION ALL SELECT 'charts', count(*) FROM charts
UNION ALL SELECT 'slug_redirects', count(*) FROM slug_redirects
UNION ALL SELECT 'variables', count(*) FROM variables
UNION ALL SELECT 'datasets', count(*) FROM datasets
UNION ALL SELECT 'sources', count(*) FROM sources
UNION ALL SELECT 'tags', count(*) FROM tags
UNION ALL SELECT 'tag_links', count(*) FROM tag_links
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'post_links', count(*) FROM post_links
UNION ALL SELECT 'post_charts', count(*) FROM post_charts
UNION ALL SELECT 'posts_unified', count(*) FROM posts_unified
UNION ALL SELECT 'charts_broken_origin_url', count(*) FROM charts_broken_origin_url
