-- uses: url_to_slug, live_slugs
SELECT chart_id, slug AS post_slug, count(*) OVER (PARTITION BY slug) AS n_charts
FROM url_to_slug JOIN live_slugs USING (slug)
