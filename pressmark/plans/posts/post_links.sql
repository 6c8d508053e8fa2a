-- uses: tag_addresses
SELECT post_id, (row_number() OVER (PARTITION BY post_id ORDER BY place) - 1)::INT AS position,
       CASE WHEN element = 'img' THEN 'image'
            WHEN NOT regexp_matches(url, '(?i)^(https?:)?//') THEN 'internal_link'
            WHEN lower(regexp_extract(url, '//([^/?#]*)', 1)) IN ('example.org', 'www.example.org') THEN 'internal_link'
            ELSE 'external_link' END AS kind,
       url
FROM tag_addresses
WHERE url != '' AND (element = 'img' OR element = 'a' AND url NOT LIKE '#%'
      AND lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*):', 1)) IN ('', 'http', 'https'))
