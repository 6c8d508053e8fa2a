WITH pieces AS (
    SELECT post_id, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (SELECT post_id,
                 regexp_extract_all(content_html,
                 '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>') AS found
          FROM posts)),
notes AS (
    SELECT post_id, place, regexp_extract(piece, '(?s)^<!--\s*(.*?)\s*-->$', 1) AS note FROM pieces),
nested AS (
    SELECT *, sum(CASE WHEN note LIKE '/wp:%' THEN -1 WHEN note LIKE 'wp:%' AND note NOT LIKE '%/' THEN 1 ELSE 0 END)
              OVER (PARTITION BY post_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS balance,
           regexp_replace(note[4:], '/$', '') AS body
    FROM notes)
SELECT post_id, (row_number() OVER (PARTITION BY post_id ORDER BY place) - 1)::INT AS position,
       regexp_extract(body, '^\S*') AS block,
       nullif(regexp_extract(body, '(?s)^\S*\s*(.*?)\s*$', 1), '') AS attributes,
       note LIKE '%/' AS self_closed, greatest(balance, 0)::INT AS depth
FROM nested WHERE note LIKE 'wp:%'
