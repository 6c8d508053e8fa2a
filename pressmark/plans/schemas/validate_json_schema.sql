-- uses: chart_configs
WITH RECURSIVE nodes(chart_id, path, shape, value) AS (
    SELECT chart_id, '', '', config FROM chart_configs WHERE config IS NOT NULL
    UNION ALL
    SELECT chart_id, nodes.path || '/' || child.key.replace('~', '~0').replace('/', '~1'),
           shape || IF(json_type(nodes.value) = 'ARRAY', '[]', '/' || child.key), coalesce(child.value, 'null')
    FROM nodes, json_each(nodes.value) child WHERE json_type(nodes.value) IN ('ARRAY', 'OBJECT')),
typed AS (
    SELECT *, TRY_CAST(value::VARCHAR AS DOUBLE) AS number, IF(json_type(value) = 'VARCHAR', value ->> '$', NULL) AS string,
           CASE WHEN number = floor(number) THEN 'INTEGER' WHEN number IS NOT NULL THEN 'FRACTION' ELSE json_type(value) END AS kind
    FROM nodes),
types(shape, kinds) AS (
    VALUES ('', ['OBJECT']), ('/version', ['INTEGER']), ('/dimensions', ['ARRAY']), ('/dimensions[]', ['OBJECT']),
           ('/dimensions[]/variableId', ['INTEGER']), ('/dimensions[]/display', ['OBJECT']),
           ('/dimensions[]/display/decimals', ['INTEGER']), ('/keywords', ['ARRAY']), ('/keywords[]', ['VARCHAR']),
           ('/yAxis', ['OBJECT']), ('/yAxis/min', ['INTEGER', 'FRACTION']), ('/yAxis/max', ['INTEGER', 'FRACTION'])),
needs(shape, member) AS (VALUES ('', 'version'), ('', 'dimensions'), ('/dimensions[]', 'axis'), ('/dimensions[]', 'variableId'))
SELECT chart_id, '' AS path, 'json' AS keyword FROM chart_configs WHERE config IS NULL
UNION SELECT chart_id, path, 'type' FROM typed JOIN types USING (shape) WHERE NOT list_contains(kinds, kind)
UNION SELECT chart_id, path || '/' || member, 'required' FROM typed JOIN needs USING (shape)
      WHERE kind = 'OBJECT' AND NOT list_contains(json_keys(value), member)
UNION SELECT chart_id, path, CASE
          WHEN shape = '/version' AND number < 1 THEN 'minimum'
          WHEN shape = '/dimensions' AND kind = 'ARRAY' AND json_array_length(value) = 0 THEN 'minItems'
          WHEN shape = '/dimensions[]/axis' AND string IN ('x', 'y', 'size') IS NOT TRUE THEN 'enum'
          WHEN shape = '/dimensions[]/display/decimals' AND number > 2 THEN 'maximum'
          WHEN shape = '/type' AND string IN ('line', 'bar', 'area', 'scatter', 'slope') IS NOT TRUE THEN 'enum'
          WHEN shape = '/keywords[]' AND string = '' THEN 'minLength'
          WHEN shape = '/minTime' AND kind != 'INTEGER' AND string IS DISTINCT FROM 'earliest' THEN 'anyOf'
          WHEN regexp_full_match(path, '/yAxis/[^/]*') AND shape NOT IN ('/yAxis/min', '/yAxis/max', '/yAxis[]')
              THEN 'additionalProperties' END AS keyword
      FROM typed WHERE keyword IS NOT NULL
