SELECT (row_number() OVER (ORDER BY avg_monthly_incidents DESC, neighborhood))::INTEGER
           AS list_position,
       neighborhood, flood_zone_pct, avg_monthly_incidents, avg_violent_pct,
       CASE WHEN median_income > 0 THEN round(median_income) END AS median_income
FROM crime_averages
WHERE flood_zone_pct > 0.5
QUALIFY list_position <= 10
