SELECT * EXCLUDE (priority) FROM (
    SELECT slug AS chart_slug, chart_id, slug AS current_slug, 'direct' AS via, chart_id AS priority FROM charts
    UNION ALL
    SELECT former.slug, chart_id, charts.slug, 'redirect', redirect_id
    FROM slug_redirects former JOIN charts USING (chart_id) WHERE kind = 'chart')
QUALIFY row_number() OVER (PARTITION BY chart_slug ORDER BY via, priority DESC) = 1
