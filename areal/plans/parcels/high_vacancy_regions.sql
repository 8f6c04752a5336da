WITH RECURSIVE members AS (
    SELECT * FROM parcel_features WHERE vacancy_rate >= 0.25
), reach AS (
    SELECT neighborhood_name AS origin, neighborhood_name AS reached FROM members
    UNION
    SELECT origin, there
    FROM reach
    JOIN adjacent_neighborhoods ON here = reached
    JOIN members ON neighborhood_name = there
)
SELECT m.neighborhood_id, m.neighborhood_name, min(o.neighborhood_id) AS region_id,
       count(*) AS region_size, sum(o.vacant_parcels) / sum(o.total_parcels) AS region_vacancy_rate
FROM reach
JOIN members m ON m.neighborhood_name = origin
JOIN members o ON o.neighborhood_name = reached
GROUP BY ALL
