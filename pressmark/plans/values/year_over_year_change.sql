-- uses: current_values
SELECT *, lag(obs_year) OVER series AS previous_year, lead(obs_year) OVER series AS next_year,
       obs_value - lag(obs_value) OVER series AS change,
       obs_value - first_value(obs_value) OVER series AS change_since_first
FROM current_values WINDOW series AS (PARTITION BY variable_id, entity_id ORDER BY obs_year)
