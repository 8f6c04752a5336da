SELECT neighborhood,
       CASE WHEN neighborhood IS NULL THEN 'no_name'
            WHEN neighborhood IN (SELECT nhd_name FROM neighborhood_sheet) THEN 'bad_income'
            WHEN n.nhd_name IS NULL THEN 'unknown_name'
            WHEN n.land_use != 'residential' THEN 'non_residential'
            ELSE 'not_in_sheet' END AS reason,
       months_of_data AS month_rows, total_incidents
FROM crime_averages
LEFT JOIN neighborhoods n ON n.nhd_name = neighborhood
WHERE median_income IS NULL OR median_income <= 0
