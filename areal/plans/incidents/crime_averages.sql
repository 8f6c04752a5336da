-- The crime table rolled up to one row per name; means are rounded in whole numbers.
SELECT neighborhood,
       sum(m.total_incidents)::BIGINT AS total_incidents,
       sum(violent_count)::BIGINT AS total_violent,
       sum(property_count)::BIGINT AS total_property,
       sum(drug_count)::BIGINT AS total_drug,
       (20 * sum(m.total_incidents) + count(*)) // (2 * count(*)) / 10 AS avg_monthly_incidents,
       (2 * sum((violent_crime_pct * 10000)::BIGINT) + count(violent_crime_pct))
           // nullif(2 * count(violent_crime_pct), 0) / 10000 AS avg_violent_pct,
       count(*) AS months_of_data,
       median_income, housing_cost_burden, flood_zone_pct
FROM crime_month_features m
GROUP BY neighborhood, median_income, housing_cost_burden, flood_zone_pct
