WITH sums AS (
    SELECT code, nhd_name, count(*) AS total, count(*) FILTER (vacant) AS vacant,
           sum(assessed_millionths) FILTER (assessed_millionths > 0) AS assessed,
           nullif(count(*) FILTER (assessed_millionths > 0), 0) AS assessed_count,
           sum(appraised_millionths) FILTER (appraised_millionths > 0) AS appraised,
           nullif(count(*) FILTER (appraised_millionths > 0), 0) AS appraised_count,
           sum(assessed_millionths) AS tax_base
    FROM land_parcels
    WHERE nhd_name IS NOT NULL
    GROUP BY code, nhd_name
)
SELECT code::BIGINT AS neighborhood_id, nhd_name AS neighborhood_name, total AS total_parcels,
       vacant AS vacant_parcels, total - vacant AS occupied_parcels,
       (20000 * vacant + total) // (2 * total) / 10000 AS vacancy_rate,
       (assessed // assessed_count + 5000) // 10000 / 100 AS avg_assessed_value,
       (appraised // appraised_count + 5000) // 10000 / 100 AS avg_appraised_value,
       sign(tax_base) * ((abs(tax_base) + 5000) // 10000) / 100 AS total_assessed_value
FROM sums
