SELECT entity_id, (floor(obs_year / 10) * 10)::INT AS decade, count(*) AS n_rows,
       count(DISTINCT variable_id) AS n_variables,
       count(*) FILTER (isfinite(obs_value)) AS n_values, n_values / n_rows AS filled_share,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM data_values GROUP BY entity_id, decade HAVING n_variables >= 2
