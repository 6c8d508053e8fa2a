WITH RECURSIVE nodes(gdoc_id, path, part, value) AS (
    SELECT gdoc_id, '', 'document', json(content_json) FROM posts_gdocs WHERE json_valid(content_json)
    UNION ALL
    SELECT gdoc_id, nodes.path || '/' || child.key,
           CASE WHEN part = 'blocks' THEN 'block' WHEN child.key = 'body' THEN 'blocks' ELSE child.key END,
           coalesce(child.value, 'null')
    FROM nodes, json_each(nodes.value) child
    WHERE CASE part WHEN 'document' THEN child.key IN ('title', 'body') WHEN 'blocks' THEN json_type(nodes.value) = 'ARRAY'
                    WHEN 'block' THEN child.key IN ('type', 'level', 'alt', 'blocks') END),
typed AS (
    SELECT *, json_type(value) AS kind, json_keys(value) AS keys, TRY_CAST(value::VARCHAR AS DOUBLE) AS number FROM nodes),
rules AS (
    SELECT gdoc_id, path, unnest([
        ('type', '', CASE WHEN part IN ('document', 'block') THEN kind != 'OBJECT' WHEN part = 'blocks' THEN kind != 'ARRAY'
                          WHEN part IN ('title', 'alt') THEN kind != 'VARCHAR'
                          WHEN part = 'level' THEN number IS NULL OR number != floor(number) END),
        ('required', '/title', part = 'document' AND kind = 'OBJECT' AND NOT list_contains(keys, 'title')),
        ('required', '/body', part = 'document' AND kind = 'OBJECT' AND NOT list_contains(keys, 'body')),
        ('required', '/type', part = 'block' AND kind = 'OBJECT' AND NOT list_contains(keys, 'type')),
        ('dependentRequired', '/alt', part = 'block' AND list_contains(keys, 'src') AND NOT list_contains(keys, 'alt')),
        ('enum', '', part = 'type' AND (value ->> '$') IN ('heading', 'text', 'list', 'chart', 'image', 'section') IS NOT TRUE),
        ('minLength', '', part IN ('title', 'alt') AND (value ->> '$') = ''),
        ('minimum', '', part = 'level' AND number < 1),
        ('maximum', '', part = 'level' AND number > 6)]) AS rule
    FROM typed)
SELECT gdoc_id, path || rule[2] AS path, rule[1] AS keyword FROM rules WHERE rule[3]
UNION ALL SELECT gdoc_id, '', 'json' FROM posts_gdocs WHERE json_valid(content_json) IS NOT TRUE
