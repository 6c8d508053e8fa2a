-- uses: chart_configs
SELECT chart_id,
       CASE WHEN json_type(config, '$.type') = 'VARCHAR' THEN config ->> '$.type' END AS chart_type,
       CASE WHEN json_type(config, '$.originUrl') = 'VARCHAR' THEN config ->> '$.originUrl' END AS origin_url,
       CASE WHEN json_type(config, '$.version') LIKE '%BIGINT' THEN (config -> '$.version')::BIGINT END AS version,
       CASE WHEN json_type(config, '$.hasMapTab') = 'BOOLEAN'
            THEN (config -> '$.hasMapTab')::BOOLEAN END AS has_map_tab,
       CASE WHEN json_type(config, '$.yAxis.max') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (config -> '$.yAxis.max')::DOUBLE END AS y_max,
       CASE WHEN json_type(config, '$.dimensions[0].variableId') LIKE '%BIGINT'
            THEN (config -> '$.dimensions[0].variableId')::BIGINT END AS first_variable_id,
       CASE WHEN json_type(config, '$.dimensions') = 'ARRAY'
            THEN json_array_length(config, '$.dimensions')::INT END AS n_dimensions
FROM chart_configs
