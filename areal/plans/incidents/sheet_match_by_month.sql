SELECT file_year, file_month,
       count(*) FILTER (median_income > 0) AS matched_names,
       coalesce(sum(total_incidents) FILTER (median_income > 0), 0)::BIGINT AS matched_incidents,
       count(*) - matched_names AS unmatched_names,
       (sum(total_incidents) - matched_incidents)::BIGINT AS unmatched_incidents
FROM crime_month_features
GROUP BY file_year, file_month
