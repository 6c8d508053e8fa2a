SELECT variable_id, IF(lo = hi, 0, least(floor((obs_value - lo) / (hi - lo) * 20), 19))::INT AS bin,
       count(*) AS n, min(obs_value) AS min_value, max(obs_value) AS max_value
FROM (SELECT *, min(obs_value) OVER (PARTITION BY variable_id) AS lo,
     max(obs_value) OVER (PARTITION BY variable_id) AS hi
      FROM data_values WHERE isfinite(obs_value))
GROUP BY ALL
