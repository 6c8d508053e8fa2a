-- uses: post_charts, chart_slug_targets
SELECT post_id, position, chart_slug, chart_id, current_slug, coalesce(via, 'missing') AS via
FROM post_charts LEFT JOIN chart_slug_targets USING (chart_slug)
