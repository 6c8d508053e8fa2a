-- uses: distinct_views
WITH dated AS (
    SELECT view_id, date_trunc('week', viewed_at)::DATE AS week, coalesce(device, 'unknown') AS series
    FROM distinct_views WHERE viewed_at IS NOT NULL),
grid AS (
    SELECT unnest((SELECT generate_series(min(week), max(week), INTERVAL 7 DAY) FROM dated))::DATE AS week, series
    FROM (SELECT DISTINCT series FROM dated))
SELECT week, series, count(view_id) AS n_views FROM grid LEFT JOIN dated USING (week, series) GROUP BY ALL
