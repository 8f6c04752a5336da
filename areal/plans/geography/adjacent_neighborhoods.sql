-- Both directions of every two neighborhoods that have an edge in common.
WITH sides AS (
    SELECT nhd_name, unnest([list_sort([ring[i], ring[i + 1]]) FOR i IN range(1, len(ring))])
        AS side
    FROM (SELECT nhd_name, unnest(rings) AS ring FROM neighborhoods)
)
SELECT DISTINCT a.nhd_name AS here, b.nhd_name AS there
FROM sides a
JOIN sides b ON a.side = b.side AND a.nhd_name != b.nhd_name
WHERE a.side[1] != a.side[2]
