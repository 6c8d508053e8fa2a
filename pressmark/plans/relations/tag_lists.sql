SELECT chart_id, count(DISTINCT tag_name) AS n_tags, string_agg(DISTINCT tag_name, '|' ORDER BY tag_name) AS tag_list
FROM charts LEFT JOIN tag_links USING (chart_id) LEFT JOIN tags USING (tag_id) GROUP BY chart_id
