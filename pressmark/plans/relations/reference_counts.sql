-- uses: resolve_chart_slugs
SELECT chart_id,
       (SELECT count(*) FROM resolve_chart_slugs e WHERE e.chart_id = c.chart_id) AS n_embeds,
       (SELECT count(DISTINCT post_id) FROM resolve_chart_slugs e WHERE e.chart_id = c.chart_id) AS n_posts,
       (SELECT count(*) FROM slug_redirects r WHERE r.chart_id = c.chart_id AND kind = 'chart') AS n_redirects,
       (SELECT count(DISTINCT tag_id) FROM tag_links t WHERE t.chart_id = c.chart_id) AS n_tags
FROM charts c
