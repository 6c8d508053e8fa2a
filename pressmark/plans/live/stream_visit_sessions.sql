-- uses: distinct_views
WITH marked AS (
    SELECT *, coalesce(viewed_at > lag(viewed_at) OVER (PARTITION BY visitor_id ORDER BY viewed_at, view_id)
                                   + INTERVAL 30 MINUTE, true) AS is_new
    FROM distinct_views WHERE visitor_id IS NOT NULL AND viewed_at IS NOT NULL),
numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY visitor_id ORDER BY viewed_at, view_id) AS visit FROM marked)
SELECT visitor_id, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS n_views,
       max(page_path) FILTER (is_new) AS entry_path
FROM numbered GROUP BY visitor_id, visit
