-- uses: chart_config_columns
SELECT chart_id, origin_url,
       regexp_matches(address, '(?i)^/([^/]|$)|^((https?:)?//)?(www\.)?example\.org(/|$)') AS on_site,
       CASE WHEN on_site
            THEN nullif(trim(regexp_replace(address, '(?i)^((https?:)?//)?(www\.)?example\.org', ''), '/'),
            '') END AS slug
FROM (SELECT *, origin_url.regexp_replace('^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g').regexp_extract('^[^?#]*') AS address
      FROM chart_config_columns WHERE regexp_matches(origin_url, '[^\s\p{Z}]'))
