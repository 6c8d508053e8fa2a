-- uses: live_words
SELECT wordpress_id, gdoc_id, slug,
       concat_ws(',', IF('energy' IN words, 'energy', NULL),
                 IF(contains(' ' || array_to_string(words, ' ') || ' ', ' forest cover '), 'forest cover', NULL),
                 IF('timber' IN words, 'timber', NULL)) AS matched_terms
FROM live_words
WHERE 'forest' IN words AND 'the' IN words AND 'rainforest' NOT IN words AND matched_terms != ''
