SELECT variable_id, nullif(parts.name, '') AS group_name, nullif(parts.low, '') AS age_from,
       nullif(parts.high, '') AS age_to, CASE WHEN parts.bracket != '' THEN parts.bracket[3:-2] END AS name_unit
FROM (SELECT variable_id,
             regexp_extract(variable_name, 'Group: (\p{L}+) - Age: ([0-9]+)-([0-9]+)( \([^()]*\))?',
                            ['name', 'low', 'high', 'bracket']) AS parts
      FROM variables)
