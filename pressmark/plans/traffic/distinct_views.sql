SELECT DISTINCT *, nullif(trim(regexp_extract(page_path, '^[^?#]*'), '/'), '') AS slug FROM pageviews
