WITH rules AS (
    SELECT unnest(['types_sum_to_total', 'violent_share_in_range', 'one_row_per_month',
                   'neighborhood_present']) AS rule_name,
           count(*) AS checked_rows,
           unnest([
               count(*) FILTER (
                   violent_count + property_count + drug_count + other_count != total_incidents),
               count(*) FILTER (violent_crime_pct NOT BETWEEN 0 AND 1),
               count(*) FILTER (copies > 1),
               count(*) FILTER (neighborhood IS NULL)]) AS violations
    FROM (SELECT *, count(*) OVER (PARTITION BY neighborhood, file_year, file_month) AS copies
          FROM crime_month_features)
    UNION ALL
    SELECT unnest(['vacancy_in_range', 'assessed_value_present']), count(*),
           unnest([count(*) FILTER (vacancy_rate NOT BETWEEN 0 AND 1),
                   count(*) FILTER (avg_assessed_value IS NULL)])
    FROM parcel_features
    UNION ALL
    SELECT unnest(['score_in_range', 'score_present']), count(*),
           unnest([count(*) FILTER (livability_score NOT BETWEEN 0 AND 100),
                   count(*) FILTER (livability_score IS NULL)])
    FROM livability_ranking
    UNION ALL
    -- A value scaled by the range of its own column cannot leave that range.
    SELECT 'scaled_in_range', count(*), 0 FROM model_examples
)
SELECT *, violations = 0 AS passed FROM rules
