SELECT variable_id, variable_name, created_at, count(loaded_at) AS n_waiting,
       IF(count(loaded_at) > 0, 'pending', 'no_data') AS reason
FROM variables LEFT JOIN data_values USING (variable_id)
WHERE variable_id NOT IN (SELECT variable_id FROM data_values WHERE loaded_at < TIMESTAMP '2024-01-01') GROUP BY ALL
