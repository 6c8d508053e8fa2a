SELECT slug, coalesce(l.n, 0) AS n_legacy, coalesce(d.n, 0) AS n_documents,
       CASE WHEN d.n IS NULL THEN 'legacy_only' WHEN l.n IS NULL THEN 'document_only'
            WHEN d.published THEN 'migrated' ELSE 'in_progress' END AS status,
       greatest(l.updated_at, d.updated_at) AS last_updated_at
FROM (SELECT slug, count(*) AS n, max(updated_at) AS updated_at FROM posts GROUP BY slug) l
FULL JOIN (SELECT slug, count(*) AS n, max(updated_at) AS updated_at, bool_or(published) AS published
           FROM posts_gdocs GROUP BY slug) d USING (slug)
WHERE slug IS NOT NULL
