-- uses: chart_configs, url_to_slug
SELECT chart_id, CASE WHEN json_type(config, '$.subtitle') = 'VARCHAR' THEN config ->> '$.subtitle' END AS subtitle,
       regexp_matches(subtitle, '[0-9]') AS has_number, nullif(regexp_extract(subtitle, '[0-9]+'), '') AS first_number,
       origin.slug AS origin_slug
FROM chart_configs LEFT JOIN url_to_slug origin USING (chart_id)
