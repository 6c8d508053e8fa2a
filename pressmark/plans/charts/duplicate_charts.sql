-- uses: chart_variables
SELECT chart_id, min(chart_id) OVER twins AS first_chart_id, count(*) OVER twins AS n_charts,
       len(ids)::INT AS n_variables
FROM (SELECT chart_id, list(variable_id ORDER BY variable_id) AS ids FROM chart_variables GROUP BY chart_id)
WINDOW twins AS (PARTITION BY ids)
QUALIFY n_charts > 1
