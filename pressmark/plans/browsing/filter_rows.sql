SELECT * EXCLUDE (received_at) FROM pageviews
WHERE device IN ('mobile', 'tablet') AND starts_with(page_path, '/grapher/')
  AND NOT starts_with(referrer, 'https://example.org/')
   OR visitor_id IS NULL AND viewed_at >= TIMESTAMP '2024-07-01'
