SELECT * FROM posts_gdocs WHERE gdoc_id NOT IN (SELECT gdoc_id FROM posts_gdocs_revisions)
UNION ALL BY NAME
SELECT * EXCLUDE (revision_id, deleted) FROM posts_gdocs_revisions
QUALIFY row_number() OVER (PARTITION BY gdoc_id ORDER BY revision_id DESC) = 1 AND NOT deleted
