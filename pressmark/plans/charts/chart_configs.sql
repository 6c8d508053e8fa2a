SELECT * REPLACE (json(CASE WHEN json_valid(config) THEN config END) AS config) FROM charts
