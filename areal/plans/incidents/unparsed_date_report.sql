SELECT regexp_replace(occurred_date, '[0-9]', '9', 'g') AS date_shape, count(*) AS row_count,
       count(DISTINCT occurred_date) AS distinct_values, min(occurred_date) AS example,
       count(*) / (SELECT count(*) FROM incidents) AS share
FROM standard_incidents
WHERE occurred_on IS NULL
GROUP BY date_shape
