SELECT variable_id, loaded_at, lead(loaded_at) OVER loads AS superseded_at, count(*) AS n_rows,
       (sum(count(*)) OVER loads)::BIGINT AS n_rows_known
FROM data_values GROUP BY variable_id, loaded_at WINDOW loads AS (PARTITION BY variable_id ORDER BY loaded_at)
