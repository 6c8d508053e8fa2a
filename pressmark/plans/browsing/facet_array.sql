-- uses: chart_configs
SELECT keyword ->> '$' AS facet_value, count(DISTINCT chart_id) AS n,
       (row_number() OVER (ORDER BY n DESC, facet_value))::INT AS rank
FROM (SELECT chart_id, unnest(json_extract(config, '$.keywords[*]')) AS keyword FROM chart_configs)
WHERE json_type(keyword) = 'VARCHAR' GROUP BY facet_value QUALIFY rank <= 30
