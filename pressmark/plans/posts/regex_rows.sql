-- uses: legacy_prose
SELECT *, rtrim(matched, ' %')::DOUBLE AS "percent"
FROM (SELECT post_id, (generate_subscripts(found, 1) - 1)::INT AS position, unnest(found) AS matched
      FROM (SELECT post_id, regexp_extract_all(prose, '([0-9]+(?:\.[0-9]+)?) ?%') AS found FROM legacy_prose))
