-- uses: chart_configs
WITH cells AS (
    SELECT chart_id, unnest(['published', 'user', 'year', 'type']) AS facet,
           unnest([published::VARCHAR, user_id::VARCHAR, year(created_at)::VARCHAR,
                   IF(json_type(config, '$.type') = 'VARCHAR', config ->> '$.type', NULL)]) AS facet_value
    FROM chart_configs
    UNION SELECT chart_id, 'keyword', keyword ->> '$'
          FROM (SELECT chart_id, unnest(json_extract(config, '$.keywords[*]')) AS keyword FROM chart_configs)
          WHERE json_type(keyword) = 'VARCHAR'
    UNION SELECT chart_id, 'tag', tag_id::VARCHAR FROM tag_links JOIN charts USING (chart_id)),
reach AS (
    SELECT chart_id, CASE WHEN bool_or(facet = 'published' AND facet_value = 'true') IS NOT TRUE THEN 0
                          WHEN bool_or(facet = 'type' AND facet_value IN ('line', 'bar')) IS NOT TRUE THEN 1
                          WHEN bool_or(facet = 'year' AND facet_value = '2024') THEN 2
                          WHEN bool_or(facet = 'keyword' AND facet_value = 'forest') IS NOT TRUE THEN 3 ELSE 4 END AS last_step
    FROM cells GROUP BY chart_id),
selected AS (
    SELECT *, count(*) OVER (PARTITION BY step) AS n_selected
    FROM (SELECT chart_id, unnest(range(last_step + 1))::INT AS step FROM reach))
SELECT step, facet, facet_value, count(*) AS n, n_selected
FROM selected JOIN cells USING (chart_id) WHERE facet_value IS NOT NULL GROUP BY ALL
