SELECT *, (row_number() OVER (PARTITION BY facet ORDER BY n DESC, facet_value))::INT AS rank,
       count(*) OVER (PARTITION BY facet) > 30 AS truncated
FROM (SELECT facet, facet_value, count(*) AS n
      FROM pageviews UNPIVOT (facet_value FOR facet IN (device, page_path, referrer))
      WHERE viewed_at >= TIMESTAMP '2024-07-01' GROUP BY ALL)
QUALIFY rank <= 30
