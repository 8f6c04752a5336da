WITH sums AS (
    SELECT CASE WHEN grouping(ward) = 1 THEN 'region' ELSE 'ward' END AS area_level, ward,
           count(*) AS total_parcels, count(*) FILTER (vacant) AS vacant_parcels,
           coalesce(sum(assessed_millionths), 0) AS whole,
           coalesce(sum(assessed_millionths) FILTER (vacant), 0) AS idle
    FROM land_parcels
    WHERE nhd_name IS NOT NULL
    GROUP BY ROLLUP (ward)
)
SELECT area_level, ward, total_parcels, vacant_parcels,
       (20000 * vacant_parcels + total_parcels) // nullif(2 * total_parcels, 0) / 100
           AS vacancy_pct,
       sign(whole) * ((abs(whole) + 5000) // 10000) / 100 AS total_assessed_value,
       sign(idle) * ((abs(idle) + 5000) // 10000) / 100 AS vacant_assessed_value
FROM sums
