SELECT file_year, file_month, count(*) AS total_rows,
       count(*) FILTER (is_unfounded = '1') AS unfounded_rows,
       count(*) FILTER (is_unfounded IS DISTINCT FROM '1' AND is_crime = '0') AS non_crime_rows,
       count(*) FILTER (counted) AS kept_rows,
       count(*) FILTER (counted AND incident_id IS NULL) AS kept_without_id
FROM standard_incidents
GROUP BY ALL
