-- with later_posts as posts
-- with later_documents as posts_gdocs
-- uses: live_words
WITH placed AS (
    SELECT wordpress_id, gdoc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position FROM live_words),
judged AS (
    SELECT wordpress_id, gdoc_id, position,
           word = 'forest' AND lead(word) OVER page = 'cover' AS phrase,
           word = 'of' AND lead(word) OVER page = 'the' AS common,
           word = 'forest'
               AND bool_or(word IN ('loss', 'timber', 'water')) OVER (page ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS near,
           starts_with(word, 'forest') AS stem
    FROM placed WINDOW page AS (PARTITION BY wordpress_id, gdoc_id ORDER BY position))
SELECT search, wordpress_id, gdoc_id, count(*) AS n_hits, min(position) AS first_position
FROM judged UNPIVOT (is_hit FOR search IN (phrase, common, near, stem)) WHERE is_hit GROUP BY ALL
