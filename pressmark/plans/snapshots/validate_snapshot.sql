WITH foreign_keys AS (
    UNPIVOT (SELECT 'posts' AS table_name, user_id FROM posts
             UNION ALL BY NAME SELECT 'posts_gdocs' AS table_name, user_id FROM posts_gdocs
             UNION ALL BY NAME SELECT 'charts' AS table_name, user_id FROM charts
             UNION ALL BY NAME SELECT 'slug_redirects' AS table_name, chart_id FROM slug_redirects
             UNION ALL BY NAME SELECT 'variables' AS table_name, dataset_id FROM variables
             UNION ALL BY NAME SELECT 'datasets' AS table_name, source_id, user_id FROM datasets
             UNION ALL BY NAME SELECT 'tag_links' AS table_name, * FROM tag_links)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE id),
known (column_name, id) AS (
    SELECT 'user_id', user_id FROM users UNION ALL SELECT 'dataset_id', dataset_id FROM datasets
    UNION ALL SELECT 'source_id', source_id FROM sources UNION ALL SELECT 'chart_id', chart_id FROM charts
    UNION ALL SELECT 'post_id', post_id FROM posts UNION ALL SELECT 'tag_id', tag_id FROM tags),
slugs (table_name, slug) AS (
    SELECT 'charts', slug FROM charts UNION ALL SELECT 'posts', slug FROM posts
    UNION ALL SELECT 'posts_gdocs', slug FROM posts_gdocs),
texts (table_name, column_name, row_id, content) AS (
    SELECT 'posts_gdocs', 'content_json', gdoc_id, content_json FROM posts_gdocs
    UNION ALL SELECT 'charts', 'config', chart_id, config FROM charts
    UNION ALL SELECT 'variables', 'display', variable_id, display FROM variables
    UNION ALL SELECT 'sources', 'description', source_id, description FROM sources)
SELECT table_name, column_name, 'orphan' AS problem, id::VARCHAR AS subject, count(*) AS n_rows
FROM foreign_keys ANTI JOIN known USING (column_name, id) GROUP BY ALL
UNION ALL
SELECT table_name, 'slug', 'repeated_slug', slug, count(*)
FROM slugs WHERE slug IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, column_name, 'invalid_json', row_id, 1 FROM texts WHERE NOT json_valid(content)
