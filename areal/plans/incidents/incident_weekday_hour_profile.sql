SELECT crime_type,
       CASE WHEN regexp_full_match(occurred_time, '([01]\d|2[0-3])(:[0-5]\d){1,2}')
            THEN occurred_time[:2]::INTEGER END AS hour_of_day,
       count(*) FILTER (dayofweek(occurred_on) = 0) AS sunday,
       count(*) FILTER (dayofweek(occurred_on) = 1) AS monday,
       count(*) FILTER (dayofweek(occurred_on) = 2) AS tuesday,
       count(*) FILTER (dayofweek(occurred_on) = 3) AS wednesday,
       count(*) FILTER (dayofweek(occurred_on) = 4) AS thursday,
       count(*) FILTER (dayofweek(occurred_on) = 5) AS friday,
       count(*) FILTER (dayofweek(occurred_on) = 6) AS saturday,
       count(*) AS row_count
FROM standard_incidents
WHERE counted AND occurred_on IS NOT NULL
GROUP BY ALL
