-- uses: current_values
SELECT variable_id, obs_year, (row_number() OVER placed)::INT AS position, entity_id, obs_value,
       (rank() OVER valued)::INT AS value_rank, (dense_rank() OVER valued)::INT AS distinct_rank,
       (ntile(4) OVER placed)::INT AS quartile, count(*) OVER (PARTITION BY variable_id, obs_year) AS n_entities
FROM current_values
WINDOW valued AS (PARTITION BY variable_id, obs_year ORDER BY obs_value DESC),
       placed AS (PARTITION BY variable_id, obs_year ORDER BY obs_value DESC, entity_id)
QUALIFY position <= 3
