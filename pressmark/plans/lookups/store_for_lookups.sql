WITH judged AS (
    SELECT variable_id, obs_value, loaded_at, true AS "all",
           loaded_at >= TIMESTAMP '2024-04-01' AND loaded_at < TIMESTAMP '2024-07-01' AS dates,
           added.variable_id IS NOT NULL AS keys, dates AND keys AS "both"
    FROM data_values
    LEFT JOIN (FROM variables WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2024-07-01') AS added
        USING (variable_id))
SELECT lookup, variable_id, count(*) AS n_rows, count(*) FILTER (isfinite(obs_value)) AS n_values,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM judged UNPIVOT (is_taken FOR lookup IN ("all", dates, keys, "both")) WHERE is_taken GROUP BY ALL
