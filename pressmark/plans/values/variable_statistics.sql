SELECT variable_id, count(*) AS n_rows, count(v) AS n_values, count(DISTINCT entity_id) AS n_entities,
       min(obs_year) AS min_year, max(obs_year) AS max_year, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value, stddev_samp(v) AS stddev_value, median(v) AS median_value
FROM (SELECT *, CASE WHEN isfinite(obs_value) THEN obs_value END AS v FROM data_values) GROUP BY variable_id
