-- uses: post_charts, document_charts, chart_slug_targets
SELECT slug AS post_slug, chart_id, current_slug AS chart_slug
FROM posts JOIN post_charts USING (post_id) JOIN chart_slug_targets USING (chart_slug)
WHERE published AND slug IN (SELECT slug FROM posts_gdocs WHERE published)
EXCEPT
SELECT slug, chart_id, current_slug
FROM posts_gdocs JOIN document_charts USING (gdoc_id) JOIN chart_slug_targets USING (chart_slug)
WHERE published
