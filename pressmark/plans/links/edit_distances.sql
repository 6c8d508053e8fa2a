-- The close pairs of the tables terms and candidates, each of (kind, text).
-- DuckDB's distance counts bytes, so the characters of each pair are first mapped to one byte each.
WITH pairs AS MATERIALIZED (
    SELECT kind, terms.text AS term, candidates.text AS candidate FROM terms JOIN candidates USING (kind)
    WHERE CASE WHEN abs(length(term) - length(candidate)) <= 2 THEN levenshtein(term, candidate) BETWEEN 1 AND 8 END)
SELECT *, array_to_string(list_distinct(string_split(term || candidate, '')), '') AS letters,
       array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes,
       levenshtein(translate(term, letters, bytes), translate(candidate, letters, bytes))::INT AS distance
FROM pairs WHERE distance <= 2
