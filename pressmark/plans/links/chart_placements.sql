-- uses: posts_unified, post_charts, document_charts, chart_slug_targets
SELECT chart_id, slug AS post_slug, sum(n)::BIGINT AS n_embeds, sum(IF(via = 'redirect', n, 0))::BIGINT AS n_outdated
FROM (SELECT slug, chart_slug, 1 AS n FROM posts_unified JOIN post_charts ON post_id = wordpress_id
      UNION ALL
      SELECT slug, chart_slug, n FROM posts_unified JOIN document_charts USING (gdoc_id))
JOIN chart_slug_targets USING (chart_slug)
WHERE slug IS NOT NULL GROUP BY ALL
