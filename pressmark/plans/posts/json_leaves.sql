WITH RECURSIVE nodes AS (
    SELECT gdoc_id, '' AS path, json(CASE WHEN json_valid(content_json) THEN content_json END) AS node FROM posts_gdocs
    UNION ALL
    SELECT gdoc_id, nodes.path || '/' || replace(replace(child.key, '~', '~0'), '/', '~1'),
           coalesce(child.value, 'null')
    FROM nodes, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY')),
typed AS (
    SELECT *, CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
                   WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(json_type(node)) END AS json_type
    FROM nodes)
SELECT gdoc_id, path, json_type,
       CASE WHEN json_type IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
       CASE WHEN json_type = 'number' THEN node::DOUBLE END AS number_value
FROM typed WHERE json_type NOT IN ('object', 'array') OR node::VARCHAR IN ('{}', '[]')
