SELECT (row_number() OVER (ORDER BY variable_id DESC))::INT AS position, variable_id, variable_name, v.created_at,
       dataset_id,
       dataset_name AS dataset_label, 'https://admin.example.org/admin/variables/' || variable_id AS variable_url,
       count(*) OVER () AS n_matching, count(*) OVER () > 6000 AS truncated
FROM variables v LEFT JOIN datasets USING (dataset_id)
WHERE variable_name ILIKE '%rate%' AND v.created_at >= TIMESTAMP '2019-01-01' AND v.created_at < TIMESTAMP '2024-07-01'
QUALIFY position <= 6000
