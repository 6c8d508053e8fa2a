-- uses: live_slugs, resolve_redirect_chains, chart_slug_targets
SELECT '/' || slug AS from_path, '/' || final_slug AS to_path, hops FROM resolve_redirect_chains
WHERE status = 'live' AND slug NOT IN (SELECT slug FROM live_slugs) AND NOT starts_with(slug, 'grapher/')
UNION ALL
SELECT '/grapher/' || chart_slug, '/grapher/' || current_slug, 1 FROM chart_slug_targets
WHERE via = 'redirect' AND current_slug IS NOT NULL
