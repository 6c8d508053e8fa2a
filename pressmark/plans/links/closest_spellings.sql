-- uses: doubtful_spellings as terms, known_spellings as candidates, edit_distances
SELECT terms.kind, text AS term, first(candidate ORDER BY distance, candidate) AS closest, min(distance) AS distance,
       count(candidate) AS n_close
FROM terms LEFT JOIN edit_distances ON edit_distances.kind = terms.kind AND term = text GROUP BY terms.kind, text
