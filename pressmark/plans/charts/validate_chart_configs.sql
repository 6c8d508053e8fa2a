-- uses: chart_configs, chart_dimensions
WITH objects AS (SELECT * FROM chart_configs WHERE json_type(config) = 'OBJECT')
SELECT chart_id, 'config' AS rule FROM charts WHERE chart_id NOT IN (SELECT chart_id FROM objects)
UNION SELECT chart_id, 'dimensions' FROM objects WHERE chart_id NOT IN (SELECT chart_id FROM chart_dimensions)
UNION SELECT chart_id, 'variableId' FROM chart_dimensions WHERE variable_id IS NULL
UNION SELECT chart_id, 'version' FROM objects WHERE json_type(config, '$.version') NOT LIKE '%BIGINT'
UNION SELECT chart_id, 'hasMapTab' FROM objects WHERE json_type(config, '$.hasMapTab') != 'BOOLEAN'
UNION SELECT chart_id, 'originUrl' FROM objects WHERE json_type(config, '$.originUrl') != 'VARCHAR'
UNION SELECT chart_id, 'keywords' FROM objects
      WHERE json_type(config, '$.keywords') != 'ARRAY'
        OR NOT list_has_all(['VARCHAR'], json_type(config, '$.keywords[*]'))
UNION SELECT chart_id, 'type' FROM objects
      WHERE json_exists(config, '$.type')
        AND (config ->> '$.type') IN ('line', 'bar', 'area', 'scatter', 'slope') IS NOT TRUE
