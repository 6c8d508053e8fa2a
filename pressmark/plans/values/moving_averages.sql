-- uses: current_values
SELECT variable_id, entity_id, obs_year,
       count(*) OVER (series RANGE 4 PRECEDING) AS n_5_years,
       avg(obs_value) OVER (series RANGE 4 PRECEDING) AS mean_5_years,
       avg(obs_value) OVER (series ROWS 2 PRECEDING) AS mean_3_points, max(obs_value) OVER series AS running_max
FROM current_values WINDOW series AS (PARTITION BY variable_id, entity_id ORDER BY obs_year)
