-- uses: post_charts, posts_unified
SELECT post_id, position, chart_slug, slug AS post_slug,
       (SELECT max(chart_id) FROM charts WHERE charts.slug = chart_slug) AS grapher_id,
       CASE WHEN regexp_matches(chart_slug, '[^\pZ\t-\r\x85]')
            THEN 'https://example.org/grapher/' || chart_slug END AS chart_slug_url,
       CASE WHEN regexp_matches(slug, '[^\pZ\t-\r\x85]') THEN 'https://example.org/' || slug END AS post_slug_url,
       (SELECT 'https://admin.example.org/admin/charts/' || max(chart_id) || '/edit'
        FROM charts WHERE charts.slug = chart_slug) AS grapher_id_url
FROM post_charts JOIN posts_unified ON wordpress_id = post_id
