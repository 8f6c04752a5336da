-- The neighborhoods that have the target and all eight features.
SELECT *
FROM (SELECT neighborhood, avg_assessed_value, avg_monthly_incidents, avg_violent_pct, vacancy_rate,
             median_income, housing_cost_burden, flood_zone_pct, avg_high_temp_f,
                 avg_daily_precip_mm
      FROM neighborhood_summary)
WHERE COLUMNS(*) IS NOT NULL
