-- uses: chart_variables, resolve_chart_slugs
SELECT dataset_id, count(DISTINCT variable_id) AS n_variables,
       count(DISTINCT variable_id) FILTER (chart_id IS NOT NULL) AS n_used_variables,
       count(DISTINCT chart_id) AS n_charts, count(DISTINCT post_id) FILTER (posts.published) AS n_posts
FROM datasets LEFT JOIN variables USING (dataset_id) LEFT JOIN chart_variables USING (variable_id)
LEFT JOIN resolve_chart_slugs USING (chart_id) LEFT JOIN posts USING (post_id)
GROUP BY dataset_id
