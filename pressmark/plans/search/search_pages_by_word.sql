-- uses: live_words
SELECT * EXCLUDE (words), len(list_filter(words, lambda w: w = 'forest')) AS n_mentions
FROM live_words WHERE 'forest' IN words
