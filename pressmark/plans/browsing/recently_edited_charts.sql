SELECT (row_number() OVER (ORDER BY updated_at DESC, chart_id DESC))::INT AS position, chart_id, title, updated_at
FROM charts WHERE updated_at IS NOT NULL QUALIFY position <= 100
