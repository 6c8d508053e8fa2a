-- uses: document_nodes
WITH objects AS (
    SELECT gdoc_id, value ->> 'type' AS block_type, value -> IF((value ->> 'type') = 'image', 'src', 'url') AS address
    FROM document_nodes WHERE type = 'OBJECT'),
found AS (
    SELECT *, regexp_replace(address ->> '$', '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS url
    FROM objects WHERE json_type(address) = 'VARCHAR'),
classified AS (
    SELECT gdoc_id, url,
           CASE WHEN block_type IN ('image', 'chart') THEN block_type
                WHEN url LIKE '#%' THEN NULL
                WHEN lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*):', 1)) NOT IN ('', 'http', 'https') THEN NULL
                WHEN NOT regexp_matches(url, '(?i)^(https?:)?//') THEN 'internal_link'
                WHEN lower(regexp_extract(url, '//([^/?#]*)', 1)) IN ('example.org', 'www.example.org')
                     THEN 'internal_link'
                ELSE 'external_link' END AS kind
    FROM found)
SELECT gdoc_id, kind, url, count(*) AS n FROM classified WHERE kind IS NOT NULL AND url != '' GROUP BY ALL
