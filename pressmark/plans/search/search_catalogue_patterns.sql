-- uses: posts_unified, legacy_prose, document_nodes
WITH texts(table_name, row_id, text) AS (
    SELECT 'posts', post_id::VARCHAR, prose FROM legacy_prose WHERE post_id IN (SELECT wordpress_id FROM posts_unified)
    UNION ALL
    SELECT 'posts_gdocs', gdoc_id, regexp_replace(string_agg(value ->> '$', ' ' ORDER BY id), '[\s\v\x{85}\p{Z}]+', ' ', 'g')
    FROM document_nodes WHERE key = 'text' AND type = 'VARCHAR' AND gdoc_id IN (SELECT gdoc_id FROM posts_unified)
    GROUP BY gdoc_id
    UNION ALL SELECT 'charts', chart_id::VARCHAR, title FROM charts
    UNION ALL SELECT 'variables', variable_id::VARCHAR, variable_name FROM variables
    UNION ALL SELECT 'datasets', dataset_id::VARCHAR, dataset_name FROM datasets
    UNION ALL SELECT 'sources', source_id::VARCHAR, source_name FROM sources),
counted AS (
    SELECT table_name, row_id,
           len(regexp_extract_all(lower(text), 'forest cover')) AS literal,
           len(regexp_extract_all(lower(text), 'm²')) AS short,
           len(regexp_extract_all(text, '(rain|de)forest[a-z]*|Age: [0-9]+-19')) AS pattern,
           len(regexp_extract_all(text, '\p{Lu}{6,}')) AS classes
    FROM texts)
SELECT search, table_name, row_id, n_matches
FROM counted UNPIVOT (n_matches FOR search IN (literal, short, pattern, classes)) WHERE n_matches > 0
