SELECT 'posts' AS table_name, row_number() OVER (ORDER BY post_id DESC) AS position, post_id::VARCHAR AS row_id
FROM posts
UNION ALL SELECT 'posts_gdocs', row_number() OVER (ORDER BY gdoc_id DESC), gdoc_id FROM posts_gdocs
UNION ALL SELECT 'charts', row_number() OVER (ORDER BY chart_id DESC), chart_id FROM charts
UNION ALL SELECT 'slug_redirects', row_number() OVER (ORDER BY redirect_id DESC), redirect_id FROM slug_redirects
UNION ALL SELECT 'variables', row_number() OVER (ORDER BY variable_id DESC), variable_id FROM variables
UNION ALL SELECT 'datasets', row_number() OVER (ORDER BY dataset_id DESC), dataset_id FROM datasets
UNION ALL SELECT 'sources', row_number() OVER (ORDER BY source_id DESC), source_id FROM sources
UNION ALL SELECT 'tags', row_number() OVER (ORDER BY tag_id DESC), tag_id FROM tags
UNION ALL SELECT 'users', row_number() OVER (ORDER BY user_id DESC), user_id FROM users
