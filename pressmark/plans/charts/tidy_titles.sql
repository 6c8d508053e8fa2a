SELECT chart_id, tidy_title, lower(tidy_title) AS search_title, length(tidy_title)::INT AS n_chars,
       split_part(tidy_title, ' ', 1) AS first_word,
       IF(length(tidy_title) <= 30, tidy_title, tidy_title[:27] || '...') AS short_title
FROM (SELECT chart_id, nullif(trim(regexp_replace(title, '[\s\v\x{85}\p{Z}]+', ' ', 'g')), '') AS tidy_title
FROM charts)
