-- uses: post_links, document_links
SELECT post_id, gdoc_id, n,
       trim(regexp_replace(address, '(?i)^((https?:)?//)?(www\.)?example\.org', ''), '/') AS target
FROM (SELECT *, regexp_extract(url, '^[^?#]*') AS address
      FROM (SELECT *, 1 AS n FROM post_links UNION ALL BY NAME SELECT * FROM document_links)
      WHERE kind = 'internal_link')
WHERE regexp_matches(address, '(?i)^/([^/]|$)|^((https?:)?//)?(www\.)?example\.org(/|$)') AND target != ''
