SELECT variable_id, variable_name, dataset_id
FROM variables WHERE regexp_matches(variable_name, '[Rr]ate - Group: \p{Lu}\p{Ll}+|\((km²|kWh)\)')
