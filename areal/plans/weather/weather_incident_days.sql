SELECT w.*, coalesce(c.incident_count, 0) AS incident_count,
       coalesce(c.violent_count, 0) AS violent_count
FROM (SELECT obs_date, count(*) AS station_count, avg(tmax_f) AS mean_tmax_f, avg(prcp)
    AS mean_prcp_mm
      FROM weather_days
      GROUP BY obs_date) w
LEFT JOIN (SELECT occurred_on, count(*) AS incident_count,
                  count(*) FILTER (crime_type = 'violent') AS violent_count
           FROM standard_incidents
           WHERE counted
           GROUP BY occurred_on) c ON c.occurred_on = w.obs_date
