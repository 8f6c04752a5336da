-- Counts by type and the violent share per official name and file month.
SELECT official_name AS neighborhood, file_year, file_month,
       count(incident_id) AS total_incidents,
       count(*) FILTER (crime_type = 'violent') AS violent_count,
       count(*) FILTER (crime_type = 'property') AS property_count,
       count(*) FILTER (crime_type = 'drug') AS drug_count,
       count(*) FILTER (crime_type = 'other') AS other_count,
       (20000 * violent_count + total_incidents) // nullif(2 * total_incidents, 0) / 10000
           AS violent_crime_pct
FROM standard_incidents
WHERE counted
GROUP BY official_name, file_year, file_month
