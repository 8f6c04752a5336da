SELECT agency, file_year, file_month, count(*) AS row_count,
       count(DISTINCT incident_id) AS distinct_ids,
       count(*) FILTER (firearm_used = 'Yes') AS firearm_rows,
       count(*) FILTER (felony_misd = 'F') AS felony_rows
FROM incidents
WHERE file_year * 100 + file_month BETWEEN 202411 AND 202502
GROUP BY ALL
