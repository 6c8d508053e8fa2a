-- uses: post_link_graph, live_slugs
WITH RECURSIVE reach(slug, other) AS (
    SELECT slug, slug FROM live_slugs UNION SELECT slug, to_slug FROM reach JOIN post_link_graph ON from_slug = other),
members AS (
    SELECT slug, min(other) AS group_slug, count(*) AS n_pages
    FROM (FROM reach INTERSECT SELECT other, slug FROM reach) GROUP BY slug),
crossings AS (
    SELECT origin.group_slug AS left_group, goal.group_slug AS entered_group
    FROM post_link_graph JOIN members AS origin ON origin.slug = from_slug JOIN members AS goal ON goal.slug = to_slug
    WHERE left_group != entered_group)
SELECT *, (SELECT count(*) FROM crossings WHERE entered_group = group_slug) AS n_entries,
       (SELECT count(*) FROM crossings WHERE left_group = group_slug) AS n_exits
FROM members
