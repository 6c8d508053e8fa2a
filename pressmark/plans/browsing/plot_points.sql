SELECT 'all' AS series, IF(lo = hi, 0, least(floor((obs_year - lo) / (hi - lo) * 100), 99))::INT AS bin,
       min(obs_year) AS first_x, max(obs_year) AS last_x, count(*) AS n, avg(obs_value) AS y
FROM (SELECT *, (min(obs_year) OVER ())::DOUBLE AS lo, (max(obs_year) OVER ())::DOUBLE AS hi
      FROM data_values WHERE isfinite(obs_value) AND obs_year IS NOT NULL)
GROUP BY bin
