-- uses: chart_variables
SELECT chart_id, coalesce(updated_at, created_at) AS edited_at,
       count(DISTINCT variable_id) AS n_newer, max(loaded_at) AS last_loaded_at
FROM charts JOIN chart_variables USING (chart_id)
JOIN (SELECT DISTINCT variable_id, loaded_at FROM data_values) USING (variable_id)
WHERE published AND loaded_at > coalesce(updated_at, created_at) GROUP BY ALL
