SELECT * FROM posts WHERE post_id NOT IN (SELECT post_id FROM posts_revisions)
UNION ALL BY NAME
SELECT * EXCLUDE (revision_id, deleted) FROM posts_revisions
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY revision_id DESC) = 1 AND NOT deleted
