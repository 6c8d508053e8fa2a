-- uses: visible_html
-- DuckDB cannot decode character references, so only those that posts commonly hold are handled.
SELECT post_id,
       html.regexp_replace('</?[A-Za-z](?:"[^"]*"|''[^'']*''|[^>"''])*>', ' ', 'g')
           .replace('&nbsp;', ' ').replace('&quot;', '"').replace('&lt;', '<').replace('&gt;', '>')
           .replace('&eacute;', 'é').replace('&#8217;', '’').replace('&#039;', '''').replace('&amp;', '&')
           .regexp_replace('[\s\v\x{85}\p{Z}]+', ' ', 'g') AS prose
FROM visible_html
