-- uses: posts_unified, legacy_prose, document_nodes
SELECT u.*, list_transform(regexp_extract_all(coalesce(l.prose, d.prose), '[\p{L}\p{Nd}]+'),
       lambda w: lower(w)) AS words
FROM posts_unified u
LEFT JOIN legacy_prose l ON l.post_id = u.wordpress_id
LEFT JOIN (SELECT gdoc_id, string_agg(value ->> '$', ' ' ORDER BY id) AS prose
           FROM document_nodes WHERE key = 'text' AND type = 'VARCHAR' GROUP BY gdoc_id) d ON d.gdoc_id = u.gdoc_id
