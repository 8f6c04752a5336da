-- Every feed file split into its trimmed header and data records, and whether it is acceptable.
WITH texts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           regexp_replace(body, '^\x{FEFF}', '') || chr(10) AS content,
           '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?' AS field
    FROM transit_files
), lines AS (
    SELECT *, regexp_full_match(content, '(?:' || field || '[,\n])*') AS closed,
           [regexp_extract_all(regexp_replace(line, '\r?\n$', ','), '(' || field || '),', 1)
            FOR line IN regexp_extract_all(content, '(?:' || field || ',)*' || field || '\n')
            IF NOT regexp_full_match(line, '\r?\n')] AS quoted
    FROM texts
), parsed AS (
    SELECT *, [[replace(regexp_extract(cell, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(cell, '^"(?:[^"]|"")*"', '') FOR cell IN cells]
               FOR cells IN quoted] AS grid
    FROM lines
)
SELECT agency, fetched_at, member_name, body, grid[2:] AS records,
       [regexp_replace(cell, '^[[:space:]]+|[[:space:]]+$', '', 'g') FOR cell IN grid[1]] AS header,
       coalesce(closed AND len(grid) > 1 AND list_max([len(cells) FOR cells IN grid]) = len(grid[1])
           AND list_has_all(header, CASE member_name
               WHEN 'stops.txt' THEN ['stop_id', 'stop_name', 'stop_lat', 'stop_lon']
               WHEN 'routes.txt'
                   THEN ['route_id', 'route_short_name', 'route_long_name', 'route_type']
               WHEN 'trips.txt' THEN ['route_id', 'service_id', 'trip_id'] END), false)
                   AS acceptable
FROM parsed
