SELECT * FROM (SELECT * REPLACE (CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value) FROM data_values)
WHERE entity_id IS NOT NULL AND obs_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY variable_id, entity_id, obs_year
                           ORDER BY loaded_at DESC, obs_value DESC NULLS LAST) = 1
