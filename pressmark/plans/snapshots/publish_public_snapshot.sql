SELECT table_name, column_name, n_rows, n_filled
FROM (UNPIVOT (
    SELECT 'posts' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM posts WHERE published
    UNION ALL BY NAME SELECT 'posts_gdocs' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
              FROM posts_gdocs WHERE published
    UNION ALL BY NAME SELECT 'charts' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM charts
    UNION ALL BY NAME SELECT 'slug_redirects' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM slug_redirects
    UNION ALL BY NAME SELECT 'variables' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM variables
    UNION ALL BY NAME SELECT 'datasets' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM datasets
    UNION ALL BY NAME SELECT 'sources' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM sources
    UNION ALL BY NAME SELECT 'tags' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM tags
    UNION ALL BY NAME SELECT 'users' AS table_name, count(*) AS n_rows, count(COLUMNS('user_id|full_name')) FROM users
    UNION ALL BY NAME SELECT 'tag_links' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM tag_links
                      WHERE post_id IS NULL OR post_id IN (SELECT post_id FROM posts WHERE published))
    ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled)
