-- uses: chart_configs
WITH objects AS (
    SELECT year(created_at)::INT AS created_year, config, count(*) OVER (PARTITION BY year(created_at)) AS n_cohort
    FROM chart_configs WHERE json_type(config) = 'OBJECT')
SELECT created_year, entry.key AS config_key,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string' WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       count(*) AS n_charts, count(*) / any_value(n_cohort) AS share
FROM objects, json_each(config) entry GROUP BY ALL
