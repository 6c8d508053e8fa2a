SELECT (row_number() OVER (ORDER BY n_rows DESC, dataset_id, obs_year))::INT AS position, *,
       count(*) OVER () > 6000 AS truncated
FROM (SELECT dataset_id, obs_year, count(*) AS n_rows, count(DISTINCT variable_id) AS n_variables
      FROM data_values JOIN variables USING (variable_id) JOIN datasets USING (dataset_id)
      WHERE obs_year >= 2000 AND namespace_name = 'inhouse' GROUP BY ALL)
QUALIFY position <= 6000
