-- uses: post_links
SELECT (place // 6000 + 1)::BIGINT AS page, (place % 6000 + 1)::INT AS page_row, post_id, position, kind, url,
       title AS post_label,
       CASE WHEN regexp_matches(slug, '[^\pZ\t-\r\x85]') THEN 'https://example.org/' || slug END AS post_url,
       count(*) OVER () AS n_matching
FROM (SELECT *, row_number() OVER (ORDER BY url, post_id DESC, position) - 1 AS place
      FROM post_links WHERE kind != 'image')
JOIN posts USING (post_id)
