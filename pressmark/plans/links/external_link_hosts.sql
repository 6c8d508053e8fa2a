-- uses: post_links, document_links
SELECT regexp_replace(lower(regexp_extract(url, '//([^/?#:]*)', 1)), '^www\.', '') AS host,
       sum(n)::BIGINT AS n_links, count(DISTINCT url) AS n_urls,
       count(DISTINCT post_id) AS n_legacy_posts, count(DISTINCT gdoc_id) AS n_documents
FROM (SELECT *, 1 AS n FROM post_links UNION ALL BY NAME SELECT * FROM document_links)
WHERE kind = 'external_link' GROUP BY ALL
