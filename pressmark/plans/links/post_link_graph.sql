-- uses: internal_link_targets, posts_unified, live_slugs
SELECT slug AS from_slug, target AS to_slug, sum(n)::BIGINT AS n_links
FROM (SELECT slug, target, n FROM posts_unified JOIN internal_link_targets ON wordpress_id = post_id
      UNION ALL
      SELECT slug, target, n FROM posts_unified JOIN internal_link_targets USING (gdoc_id))
WHERE slug != target AND target IN (SELECT slug FROM live_slugs) GROUP BY ALL
