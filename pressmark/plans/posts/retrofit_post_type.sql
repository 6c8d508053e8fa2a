SELECT post_id, legacy_kind,
       CASE legacy_kind WHEN 'entry' THEN 'linear-topic-page' WHEN 'about' THEN 'about-page'
            ELSE 'article' END AS post_type
FROM posts
