SELECT agency, stop_id, stop_lat, stop_lon,
       CASE WHEN stop_lat IS NULL OR stop_lon IS NULL THEN 'missing'
            WHEN place[1] IS NULL OR place[2] IS NULL THEN 'not_a_number'
            WHEN place[1] NOT BETWEEN 35 AND 44 OR place[2] NOT BETWEEN -97 AND -87
                THEN 'outside_region' END AS problem
FROM (SELECT *, [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       AND isfinite(try_cast(t AS DOUBLE))
                      THEN try_cast(t AS DOUBLE) END
                 FOR t IN [regexp_replace(c, '^[[:space:]]+|[[:space:]]+$', '', 'g')
                           FOR c IN [stop_lat, stop_lon]]] AS place
      FROM transit_stops_current)
WHERE problem IS NOT NULL
