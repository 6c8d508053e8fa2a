-- uses: posts_unified
SELECT * FROM posts_unified
