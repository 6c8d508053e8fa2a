-- uses: current_values
WITH earlier AS (
    SELECT variable_id, entity_id, obs_year, max(obs_value) AS old_value
    FROM (SELECT * FROM data_values
          WHERE entity_id IS NOT NULL AND obs_year IS NOT NULL AND loaded_at < TIMESTAMP '2024-01-01'
          QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY variable_id, entity_id, obs_year))
    WHERE isfinite(obs_value) GROUP BY ALL)
SELECT variable_id, count(*) FILTER (old_value IS NULL) AS n_added, count(*) FILTER (obs_value IS NULL) AS n_removed,
       count(*) FILTER (old_value != obs_value) AS n_changed, count(*) FILTER (old_value = obs_value) AS n_unchanged
FROM earlier FULL JOIN current_values USING (variable_id, entity_id, obs_year)
GROUP BY variable_id HAVING n_unchanged < count(*)
