WITH foreign_keys (table_name, column_name, row_id, parent_id) AS (
    SELECT 'charts', 'user_id', chart_id::VARCHAR, user_id FROM charts
    UNION ALL SELECT 'posts', 'user_id', post_id::VARCHAR, user_id FROM posts
    UNION ALL SELECT 'posts_gdocs', 'user_id', gdoc_id, user_id FROM posts_gdocs
    UNION ALL SELECT 'datasets', 'user_id', dataset_id::VARCHAR, user_id FROM datasets
    UNION ALL SELECT 'datasets', 'source_id', dataset_id::VARCHAR, source_id FROM datasets
    UNION ALL SELECT 'variables', 'dataset_id', variable_id::VARCHAR, dataset_id FROM variables
    UNION ALL SELECT 'slug_redirects', 'chart_id', redirect_id::VARCHAR, chart_id FROM slug_redirects),
parents (column_name, parent_id, label) AS (
    SELECT 'user_id', user_id, full_name FROM users
    UNION ALL SELECT 'source_id', source_id, source_name FROM sources
    UNION ALL SELECT 'dataset_id', dataset_id, dataset_name FROM datasets
    UNION ALL SELECT 'chart_id', chart_id, title FROM charts)
SELECT foreign_keys.*, parents.parent_id IS NOT NULL AS found, label
FROM foreign_keys LEFT JOIN parents USING (column_name, parent_id)
