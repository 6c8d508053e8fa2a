-- uses: missed_addresses as terms, served_addresses as candidates, edit_distances
SELECT text AS slug, n_views, first(candidate ORDER BY distance, candidate) AS suggested_slug, min(distance) AS distance,
       count(candidate) AS n_close
FROM terms LEFT JOIN edit_distances ON term = text GROUP BY text, n_views
