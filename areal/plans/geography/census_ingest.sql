WITH grids AS (
    SELECT file_id, fetched_at, from_json(body, '[["VARCHAR"]]') AS grid
    FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM census_files)
    WHERE json_type(body) = 'ARRAY' AND list_has_all(['ARRAY'], json_type(body, '$[*]'))
), picked AS (
    SELECT file_id, fetched_at, place,
           [cells[list_position(header, wanted)] FOR wanted IN [
               'state', 'county', 'tract', 'NAME', 'B19013_001E', 'B01001_001E', 'B25070_001E',
               'B25070_007E', 'B25070_008E', 'B25070_009E', 'B25070_010E']] AS cells
    FROM (SELECT file_id, fetched_at, grid[1] AS header, unnest(grid) AS cells,
                 generate_subscripts(grid, 1) AS place
          FROM grids)
    WHERE len(cells) = len(header) AND cells IS DISTINCT FROM header
), typed AS (
    SELECT cells[1] || cells[2] || cells[3] AS geoid, cells[2] AS county, cells[4] AS tract_name,
           [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(t AS DOUBLE)) AND try_cast(t AS DOUBLE) >= 0
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN [regexp_replace(c, '^[[:space:]]+|[[:space:]]+$', '', 'g') FOR c IN cells[5:]]]
               AS estimates
    FROM picked
    WHERE county IN ('189', '510') AND geoid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY fetched_at DESC, file_id DESC,
        place DESC) = 1
)
SELECT geoid, county, tract_name, nullif(estimates[1], 0) AS median_income,
       estimates[2] AS population, estimates[3] AS renter_households,
       (estimates[4] + estimates[5] + estimates[6] + estimates[7]) / nullif(estimates[3], 0)
           AS housing_cost_burden
FROM typed
