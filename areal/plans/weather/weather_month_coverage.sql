WITH months AS (
    SELECT station_id,
           unnest(generate_series(date_trunc('month', min(obs_date)), max(obs_date),
                                  INTERVAL 1 MONTH)) AS first_day
    FROM weather_days
    GROUP BY station_id
)
SELECT station_id, year(first_day)::INTEGER AS obs_year, month(first_day)::INTEGER AS obs_month,
       count(obs_date) AS day_count, day(last_day(first_day)) - day_count AS missing_days,
       count(tmax_c) AS days_with_tmax, count(prcp) AS days_with_prcp
FROM months
LEFT JOIN (SELECT *, date_trunc('month', obs_date) AS first_day FROM weather_days)
    USING (station_id, first_day)
GROUP BY station_id, first_day
