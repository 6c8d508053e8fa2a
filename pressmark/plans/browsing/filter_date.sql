SELECT variable_id, variable_name, created_at FROM variables WHERE year(created_at) IN (2022, 2023)
