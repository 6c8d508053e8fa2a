-- uses: distinct_views
SELECT viewed_at::DATE AS day, slug, count(*) AS n_views FROM distinct_views WHERE viewed_at IS NOT NULL GROUP BY ALL
