SELECT facet, facet_value, count(*) AS n,
       (row_number() OVER (PARTITION BY facet ORDER BY n DESC, facet_value))::INT AS rank
FROM (SELECT unnest(['day', 'month', 'year']) AS facet, left(created_at::VARCHAR, unnest([10, 7, 4])) AS facet_value
      FROM variables WHERE created_at IS NOT NULL)
GROUP BY facet, facet_value QUALIFY rank <= 30
