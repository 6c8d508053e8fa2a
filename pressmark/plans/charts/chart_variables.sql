-- uses: chart_dimensions
SELECT DISTINCT chart_id, variable_id FROM chart_dimensions WHERE variable_id IS NOT NULL
