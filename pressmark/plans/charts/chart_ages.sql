SELECT chart_id, created_at::DATE AS created_on, strftime(created_at, '%Y-%m') AS created_month,
       isodow(created_at)::INT AS weekday, (updated_at::DATE - created_at::DATE)::INT AS days_to_update,
       (coalesce(updated_at, created_at) + INTERVAL 18 MONTH)::DATE AS review_on
FROM charts
