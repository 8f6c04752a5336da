SELECT c.* EXCLUDE (median_income, housing_cost_burden, flood_zone_pct),
       p.* EXCLUDE (neighborhood_id, neighborhood_name),
       median_income, housing_cost_burden, flood_zone_pct,
       sign(tmax_f) * ((abs(tmax_f) + 50000) // 100000) / 10 AS avg_high_temp_f,
       sign(tmin_f) * ((abs(tmin_f) + 50000) // 100000) / 10 AS avg_low_temp_f,
       sign(prcp) * ((abs(prcp) + 5000) // 10000) / 100 AS avg_daily_precip_mm,
       sign(total_snow) * ((abs(total_snow) + 500000) // 1000000) / 1 AS total_snowfall_mm,
       sign(max_prcp) * ((abs(max_prcp) + 5000) // 10000) / 100 AS max_single_day_precip_mm
FROM crime_averages c
LEFT JOIN parcel_features p ON p.neighborhood_name = c.neighborhood
JOIN weather_sums pooled ON pooled.station_id IS NULL
WHERE median_income > 0
