SELECT variable_id, entity_id, obs_year, max(obs_value) AS obs_value
FROM (SELECT * FROM data_values WHERE entity_id IS NOT NULL AND obs_year IS NOT NULL
      QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY variable_id, entity_id, obs_year))
WHERE isfinite(obs_value) GROUP BY ALL
