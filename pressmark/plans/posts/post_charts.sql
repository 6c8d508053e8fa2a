-- uses: tag_addresses
SELECT post_id, (row_number() OVER (PARTITION BY post_id ORDER BY place) - 1)::INT AS position, slug[9:] AS chart_slug
FROM (SELECT *, trim(regexp_replace(address, '(?i)^((https?:)?//)?(www\.)?example\.org', ''), '/') AS slug
      FROM (SELECT *, regexp_extract(url, '^[^?#]*') AS address FROM tag_addresses WHERE element = 'iframe')
      WHERE regexp_matches(address, '(?i)^/([^/]|$)|^((https?:)?//)?(www\.)?example\.org(/|$)'))
WHERE starts_with(slug, 'grapher/')
