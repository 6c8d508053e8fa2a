-- uses: internal_link_targets, live_slugs
WITH links AS (
    SELECT post_id, target, IF(starts_with(target, 'grapher/'), 'chart', 'post') AS target_kind,
           regexp_replace(target, '^grapher/', '') AS own_slug, count(*) AS n_links
    FROM internal_link_targets JOIN posts USING (post_id) WHERE published GROUP BY ALL)
SELECT post_id, target, target_kind, n_links,
       EXISTS (SELECT 1 FROM slug_redirects WHERE kind = target_kind AND slug = own_slug) AS has_redirect
FROM links
WHERE IF(target_kind = 'chart', own_slug IN (SELECT slug FROM charts),
     own_slug IN (SELECT slug FROM live_slugs)) IS NOT TRUE
