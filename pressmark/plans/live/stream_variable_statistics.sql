-- uses: variable_statistics
SELECT * EXCLUDE (n_entities, median_value)
FROM variable_statistics
JOIN (SELECT variable_id, max(loaded_at) AS last_loaded_at FROM data_values GROUP BY ALL) USING (variable_id)
