-- uses: post_link_graph, distinct_views
WITH moves AS (
    SELECT view_id, slug AS to_slug,
           nullif(trim(regexp_replace(address, '(?i)^((https?:)?//)?(www\.)?example\.org', ''), '/'), '') AS from_slug
    FROM (SELECT *, regexp_extract(trim(referrer), '^[^?#]*') AS address FROM distinct_views)
    WHERE regexp_matches(address, '(?i)^/([^/]|$)|^((https?:)?//)?(www\.)?example\.org(/|$)'))
SELECT from_slug, to_slug, n_links, count(view_id) AS n_clicks
FROM post_link_graph LEFT JOIN moves USING (from_slug, to_slug) GROUP BY ALL
