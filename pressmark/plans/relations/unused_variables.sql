-- uses: chart_variables
SELECT variable_id, variable_name, dataset_id,
       (SELECT count(*) FROM variables sibling
        WHERE sibling.dataset_id = v.dataset_id AND sibling.variable_id IN (SELECT variable_id FROM chart_variables)
       ) AS n_used_siblings
FROM variables v
WHERE variable_id IN (SELECT variable_id FROM data_values)
  AND variable_id NOT IN (SELECT variable_id FROM chart_variables)
