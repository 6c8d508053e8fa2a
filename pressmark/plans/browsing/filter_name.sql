SELECT 'exact' AS mode, variable_id, variable_name FROM variables WHERE lower(variable_name) = 'forest area'
UNION ALL SELECT 'contains', variable_id, variable_name FROM variables WHERE contains(variable_name, '%')
UNION ALL SELECT 'prefix', variable_id, variable_name FROM variables WHERE starts_with(lower(variable_name), 'forest_')
UNION ALL SELECT 'suffix', variable_id, variable_name FROM variables WHERE ends_with(lower(variable_name), '(km²)')
