WITH span AS (
    SELECT unnest(generate_series(min(file_year * 12 + file_month - 1),
                                  max(file_year * 12 + file_month - 1))) AS number
    FROM incidents
), filled AS (
    SELECT n.nhd_name AS neighborhood, number,
           coalesce(m.total_incidents, 0) AS total_incidents,
           coalesce(m.violent_count, 0) AS violent_count
    FROM (SELECT nhd_name, unnest((SELECT list(number) FROM span)) AS number
          FROM neighborhoods WHERE land_use = 'residential') n
    LEFT JOIN crime_months m
        ON m.neighborhood = n.nhd_name AND m.file_year * 12 + m.file_month - 1 = number
)
SELECT neighborhood, (number // 12)::INTEGER AS file_year, (number % 12 + 1)::INTEGER AS file_month,
       total_incidents, violent_count,
       avg(total_incidents) OVER last_year AS trailing_mean,
       sum(violent_count) OVER last_year / nullif(sum(total_incidents) OVER last_year, 0)
           AS trailing_violent_share,
       total_incidents - lag(total_incidents, 12) OVER (PARTITION BY neighborhood ORDER BY number)
           AS change_from_year_before
FROM filled
WINDOW last_year AS (PARTITION BY neighborhood ORDER BY number ROWS 11 PRECEDING)
