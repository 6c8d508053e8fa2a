-- uses: chart_configs
SELECT *, variable_id IN (SELECT variable_id FROM variables) IS TRUE AS variable_exists
FROM (SELECT chart_id, position,
             CASE WHEN json_type(item, '$.axis') = 'VARCHAR' THEN item ->> '$.axis' END AS axis,
             CASE WHEN json_type(item, '$.variableId') LIKE '%BIGINT'
                  THEN (item -> '$.variableId')::BIGINT END AS variable_id
      FROM (SELECT chart_id, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS position
            FROM (SELECT chart_id, json_extract(config, '$.dimensions[*]') AS items FROM chart_configs)))
