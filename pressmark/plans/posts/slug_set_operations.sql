SELECT 'union_all' AS operation, slug, count(*) AS n
FROM (SELECT slug FROM posts UNION ALL SELECT slug FROM posts_gdocs) GROUP BY slug
UNION ALL SELECT 'union', slug, 1 FROM (SELECT slug FROM posts UNION SELECT slug FROM posts_gdocs)
UNION ALL SELECT 'intersect', slug, 1 FROM (SELECT slug FROM posts INTERSECT SELECT slug FROM posts_gdocs)
UNION ALL SELECT 'except', slug, 1 FROM (SELECT slug FROM posts EXCEPT SELECT slug FROM posts_gdocs)
