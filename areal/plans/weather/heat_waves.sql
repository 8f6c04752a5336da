SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(*)::INTEGER AS day_count, max(tmax_f) AS peak_tmax_f
FROM (SELECT *, obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INTEGER
                    AS spell
      FROM weather_days
      WHERE tmax_f >= 90)
GROUP BY station_id, spell
HAVING count(*) >= 3
