WITH cells (table_name, column_name, row_id, cell) AS (
    SELECT 'charts', unnest(['chart_id', 'slug']), chart_id::VARCHAR, unnest([chart_id::VARCHAR, slug]) FROM charts
    UNION ALL SELECT 'variables', unnest(['variable_id', 'dataset_id']), variable_id, unnest([variable_id, dataset_id])
              FROM variables
    UNION ALL SELECT 'datasets', 'dataset_id', dataset_id, dataset_id FROM datasets
    UNION ALL SELECT 'tags', 'tag_id', tag_id, tag_id FROM tags
    UNION ALL SELECT 'posts', 'slug', post_id, slug FROM posts
    UNION ALL SELECT 'posts_gdocs', unnest(['gdoc_id', 'slug']), gdoc_id, unnest([gdoc_id, slug]) FROM posts_gdocs
    UNION ALL SELECT 'slug_redirects', unnest(['chart_id', 'slug']), redirect_id, unnest([chart_id::VARCHAR, slug])
              FROM slug_redirects WHERE kind = 'chart')
SELECT table_name, column_name, row_id,
       CASE column_name
            WHEN 'slug' THEN 'https://example.org/' || IF(table_name LIKE 'posts%', '', 'grapher/') || cell
            ELSE 'https://admin.example.org/admin/' || replace(column_name, '_id', 's/') || cell
                 || CASE column_name WHEN 'chart_id' THEN '/edit' WHEN 'gdoc_id' THEN '/preview' ELSE '' END END AS url,
       CASE column_name
            WHEN 'slug' THEN 'Open ' || IF(table_name LIKE 'posts%', 'post', 'chart')
                 || ' on example.org (only works if published)'
            WHEN 'gdoc_id' THEN 'Preview post in grapher admin'
            ELSE 'Open ' || replace(column_name, '_id', '') || ' in grapher admin' END AS link_title
FROM cells WHERE regexp_matches(cell, '[^\s\p{Z}]')
