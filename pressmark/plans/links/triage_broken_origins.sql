-- uses: charts_broken_origin_url, url_to_slug, resolve_redirect_chains
SELECT chart_id, origin.slug AS origin_slug,
       CASE WHEN origin.slug IS NULL THEN 'no_slug' WHEN hops IS NULL THEN 'dead' ELSE 'redirected' END AS status,
       final_slug, hops
FROM charts_broken_origin_url JOIN url_to_slug origin USING (chart_id)
LEFT JOIN resolve_redirect_chains walk ON walk.slug = origin.slug AND walk.status = 'live' AND hops <= 5
