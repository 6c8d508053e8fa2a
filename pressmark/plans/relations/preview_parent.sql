SELECT r.*, c.chart_id IS NOT NULL AS found, c.slug AS parent_slug, c.title AS parent_title,
       c.published AS parent_published
FROM slug_redirects r LEFT JOIN charts c ON c.chart_id = r.chart_id
