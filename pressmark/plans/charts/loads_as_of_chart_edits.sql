-- uses: chart_variables
WITH edits AS (
    SELECT chart_id, variable_id, unnest(['created', 'updated']) AS event, unnest([created_at, updated_at]) AS edited_at
    FROM chart_variables JOIN charts USING (chart_id)),
loads AS (SELECT variable_id, loaded_at AS moment, count(*) AS n FROM data_values GROUP BY ALL)
SELECT chart_id, variable_id, event, edited_at,
       max(moment) FILTER (moment <= edited_at) AS loaded_at, min(moment) FILTER (moment > edited_at) AS next_loaded_at,
       IF(edited_at IS NULL, NULL, coalesce(sum(n) FILTER (moment <= edited_at), 0))::BIGINT AS n_rows_known
FROM edits LEFT JOIN loads USING (variable_id) GROUP BY chart_id, variable_id, event, edited_at
