WITH placed AS (SELECT variable_id, created_at, (coalesce(created_at, '-infinity'), variable_id) AS place
FROM variables)
SELECT page, (row_number() OVER (PARTITION BY page ORDER BY place DESC))::INT AS position, variable_id, created_at,
       count(*) OVER (PARTITION BY page) > 6000 AS has_more
FROM (SELECT 'first' AS page, * FROM placed
      UNION ALL SELECT 'dated', * FROM placed WHERE place < (TIMESTAMP '2022-07-28', 800)
      UNION ALL SELECT 'undated', * FROM placed WHERE place < (TIMESTAMP '-infinity', 800))
QUALIFY position <= 6000
