SELECT (row_number() OVER (ORDER BY livability_score, neighborhood))::INTEGER AS list_position,
       neighborhood, livability_score, safety_score, vacancy_score, income_score, flood_score,
       avg_monthly_incidents, vacancy_rate, median_income, flood_zone_pct
FROM livability_ranking
WHERE livability_score IS NOT NULL
QUALIFY list_position <= 15
