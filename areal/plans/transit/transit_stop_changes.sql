WITH snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY agency ORDER BY fetched_at) AS turn
    FROM feed_members
    WHERE member_name = 'stops.txt' AND acceptable
), picked AS (
    SELECT agency, turn, line,
           [nullif(cells[list_position(header, wanted)], '')
            FOR wanted IN ['stop_id', 'stop_name', 'stop_lat', 'stop_lon']] AS cells
    FROM (SELECT agency, turn, header, unnest(records) AS cells,
                 generate_subscripts(records, 1) AS line
          FROM snapshots)
), stops AS (
    SELECT agency, turn, cells[1] AS stop_id, cells[2] AS stop_name,
           [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN [regexp_replace(c, '^[[:space:]]+|[[:space:]]+$', '', 'g') FOR c IN cells[3:]]]
               AS place
    FROM picked
    WHERE stop_id IS NOT NULL
    QUALIFY line = max(line) OVER (PARTITION BY agency, turn, stop_id)
)
SELECT agency, fetched_at, stop_id,
       CASE WHEN older.place IS NULL THEN 'added'
            WHEN newer.place IS NULL THEN 'removed'
            WHEN older.place IS DISTINCT FROM newer.place THEN 'moved'
            WHEN older.stop_name IS DISTINCT FROM newer.stop_name THEN 'renamed' END AS change_kind,
       older.stop_name AS old_name, newer.stop_name AS new_name
FROM stops newer
FULL JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM stops) older USING (agency, turn, stop_id)
JOIN snapshots USING (agency, turn)
WHERE turn > 1 AND change_kind IS NOT NULL
