SELECT ucr_category, crime_type, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS share,
       count(*) / sum(count(*)) OVER (PARTITION BY crime_type) AS share_of_type
FROM standard_incidents
GROUP BY ucr_category, crime_type
