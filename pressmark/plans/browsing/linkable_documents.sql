SELECT * EXCLUDE (content_json) FROM posts_gdocs
WHERE published AND regexp_matches(slug, '[^\s\p{Z}]') AND regexp_matches(title, '[^\s\p{Z}]')
