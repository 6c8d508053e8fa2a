SELECT variable_id, variable_name, dataset_id, dataset_name, namespace_name,
       CASE WHEN namespace_name = 'inhouse' THEN 'individual' WHEN namespace_name IS NOT NULL
            THEN 'bulk' END AS upload_kind,
       source_id, source_name,
       CASE WHEN json_type(notes, '$.additionalInfo') = 'VARCHAR'
            THEN notes ->> '$.additionalInfo' END AS additional_info
FROM variables LEFT JOIN datasets USING (dataset_id)
LEFT JOIN (SELECT *, CASE WHEN json_valid(description) THEN description END AS notes FROM sources) USING (source_id)
