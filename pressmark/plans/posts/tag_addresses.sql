-- uses: visible_html
WITH tags_found AS (
    SELECT post_id, unnest(found) AS tag, generate_subscripts(found, 1) AS place
    FROM (SELECT post_id, regexp_extract_all(html, '<[A-Za-z](?:"[^"]*"|''[^'']*''|[^>"''])*>') AS found
    FROM visible_html)),
named AS (
    SELECT post_id, place, lower(regexp_extract(tag, '^<([^\s/>]+)', 1)) AS element,
           regexp_extract_all(tag, '[^\s=]+\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*)') AS attributes
    FROM tags_found)
SELECT post_id, place, element,
       list_filter(attributes, lambda a: regexp_matches(a, IF(element = 'a', '(?i)^href\s*=', '(?i)^src\s*=')))[1]
           .regexp_replace('^[^=]*=\s*', '').regexp_replace('(?s)^["''](.*).$', '\1')
           .regexp_replace('^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g').replace('&amp;', '&') AS url
FROM named WHERE element IN ('a', 'img', 'iframe')
