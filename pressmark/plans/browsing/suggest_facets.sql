SELECT table_name, column_name, count(DISTINCT cell) AS n_distinct, count(cell) AS n_filled
FROM (UNPIVOT (SELECT 'posts' AS table_name, COLUMNS(*)::VARCHAR FROM posts
               UNION ALL BY NAME SELECT 'posts_gdocs' AS table_name, COLUMNS(*)::VARCHAR FROM posts_gdocs
               UNION ALL BY NAME SELECT 'charts' AS table_name, COLUMNS(*)::VARCHAR FROM charts
               UNION ALL BY NAME SELECT 'variables' AS table_name, COLUMNS(*)::VARCHAR FROM variables
               UNION ALL BY NAME SELECT 'datasets' AS table_name, COLUMNS(*)::VARCHAR FROM datasets
               UNION ALL BY NAME SELECT 'pageviews' AS table_name, COLUMNS(*)::VARCHAR FROM pageviews)
      ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell)
GROUP BY ALL HAVING n_distinct BETWEEN 2 AND 30 AND n_distinct < n_filled
