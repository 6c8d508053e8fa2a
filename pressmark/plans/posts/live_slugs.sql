SELECT slug FROM posts WHERE published AND slug IS NOT NULL
UNION
SELECT slug FROM posts_gdocs WHERE published AND slug IS NOT NULL
