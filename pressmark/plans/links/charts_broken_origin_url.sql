-- uses: url_to_slug, live_slugs
SELECT chart_id, charts.slug, origin_url
FROM charts JOIN url_to_slug origin USING (chart_id)
WHERE NOT EXISTS (SELECT 1 FROM live_slugs WHERE live_slugs.slug = origin.slug)
