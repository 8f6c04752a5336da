SELECT station_id, day_count, r[1] AS avg_tmax_c, r[2] AS avg_tmin_c, r[3] AS avg_tmax_f,
       r[4] AS avg_tmin_f, r[5] AS avg_prcp_mm, r[6] AS max_prcp_mm, r[7] AS max_snow_mm,
       r[8] AS total_snow_mm
FROM (SELECT *, [sign(v) * ((abs(v) + 5000) // 10000) / 100
                 FOR v IN [tmax_c, tmin_c, tmax_f, tmin_f, prcp, max_prcp, max_snow, total_snow]]
                     AS r
      FROM weather_sums)
