-- uses: live_words
WITH corpus AS (SELECT count(*) AS n, avg(len(words)) AS a FROM live_words WHERE len(words) > 0),
hits AS (
    SELECT wordpress_id, gdoc_id, l, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT wordpress_id, gdoc_id, len(words) AS l, unnest(words) AS word FROM live_words)
    WHERE word IN ('forest', 'energy', 'water') GROUP BY wordpress_id, gdoc_id, l, word)
SELECT wordpress_id, gdoc_id, count(*)::INT AS n_terms,
       sum(ln(1 + ((SELECT n FROM corpus) - d + 0.5) / (d + 0.5))
           * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / (SELECT a FROM corpus)))) AS score
FROM hits GROUP BY wordpress_id, gdoc_id
