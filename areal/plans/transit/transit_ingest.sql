-- Walks through each agency's deliveries in turn, carrying the checkpoint along.
WITH RECURSIVE deliveries AS (
    SELECT agency, fetched_at, row_number() OVER (PARTITION BY agency ORDER BY fetched_at) AS turn,
           to_json(list([member_name, body] ORDER BY member_name))::VARCHAR AS content,
           count(*) FILTER (acceptable) = 3 AS faultless
    FROM feed_members
    GROUP BY agency, fetched_at
), walk AS (
    SELECT DISTINCT agency, 0::BIGINT AS turn, NULL::VARCHAR AS saved, false AS unchanged
    FROM deliveries
    UNION ALL
    SELECT d.agency, d.turn, CASE WHEN d.faultless THEN d.content ELSE w.saved END,
           d.content IS NOT DISTINCT FROM w.saved
    FROM walk w
    JOIN deliveries d ON d.agency = w.agency AND d.turn = w.turn + 1
)
SELECT t.agency, t.fetched_at, table_name,
       CASE WHEN unchanged THEN 'unchanged' WHEN m.acceptable THEN 'written' ELSE 'rejected' END
           AS status,
       CASE WHEN status = 'written' THEN len(m.records) ELSE 0 END AS row_count
FROM (SELECT agency, fetched_at, unchanged, unnest(['stops', 'routes', 'trips']) AS table_name
      FROM deliveries JOIN walk USING (agency, turn)) t
LEFT JOIN feed_members m
    ON m.agency = t.agency AND m.fetched_at = t.fetched_at AND m.member_name = table_name || '.txt'
