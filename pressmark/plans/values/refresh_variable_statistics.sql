-- uses: variable_statistics
SELECT *, variable_id IN (SELECT variable_id FROM data_values WHERE loaded_at >= DATE '2024-01-01') AS refreshed
FROM variable_statistics
