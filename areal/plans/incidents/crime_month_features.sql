SELECT m.*, s.income AS median_income, s.housing_cost_burden_ratio AS housing_cost_burden,
       s.flood_zone_pct, NULL::INTEGER AS population, NULL::DOUBLE AS crime_rate_per_1000
FROM crime_months m
LEFT JOIN neighborhood_sheet s ON s.nhd_name = m.neighborhood
