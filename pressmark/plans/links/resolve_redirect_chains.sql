-- uses: live_slugs
WITH RECURSIVE steps AS (
    SELECT slug, arg_max(to_slug, redirect_id) AS to_slug
    FROM slug_redirects WHERE kind = 'post' AND to_slug IS NOT NULL GROUP BY slug),
walks AS (
    SELECT slug, to_slug AS reached, [to_slug] AS seen FROM steps
    UNION ALL
    SELECT walks.slug, steps.to_slug, list_append(seen, steps.to_slug)
    FROM walks JOIN steps ON steps.slug = reached
    WHERE reached NOT IN (SELECT slug FROM live_slugs) AND NOT list_contains(seen, steps.to_slug))
SELECT slug,
       CASE WHEN reached IS NULL THEN 'loop' WHEN reached IN (SELECT slug FROM live_slugs) THEN 'live'
            ELSE 'dead' END AS status,
       reached AS final_slug, len(seen)::INT AS hops
FROM steps LEFT JOIN (
    SELECT * FROM walks WHERE reached IN (SELECT slug FROM live_slugs) OR reached NOT IN (SELECT slug FROM steps))
    USING (slug)
