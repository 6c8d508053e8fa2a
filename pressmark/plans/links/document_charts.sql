-- uses: document_links
SELECT gdoc_id, n, slug[9:] AS chart_slug
FROM (SELECT *, trim(regexp_replace(address, '(?i)^((https?:)?//)?(www\.)?example\.org', ''), '/') AS slug
      FROM (SELECT *, regexp_extract(url, '^[^?#]*') AS address FROM document_links WHERE kind = 'chart')
      WHERE regexp_matches(address, '(?i)^/([^/]|$)|^((https?:)?//)?(www\.)?example\.org(/|$)'))
WHERE starts_with(slug, 'grapher/')
