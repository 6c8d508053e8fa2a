SELECT post_id,
       regexp_replace(content_html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', ' ', 'g') AS html
FROM posts
