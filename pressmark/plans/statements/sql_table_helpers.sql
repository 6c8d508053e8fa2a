WITH members AS (
    SELECT source_id, entry.key AS member,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string' WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type,
           regexp_extract_all(IF(entry.type = 'VARCHAR', entry.value ->> '$', ''), '[0-9]+(?:\.[0-9]+)?') AS matches
    FROM sources, json_each(CASE WHEN json_valid(description) THEN description END) AS entry WHERE entry.key IS NOT NULL)
SELECT source_id, member, json_type, (generate_subscripts(matches, 1) - 1)::INT AS position, unnest(matches) AS matched
FROM members
UNION ALL SELECT source_id, member, json_type, NULL, NULL FROM members WHERE len(matches) = 0
