WITH names AS (
    SELECT unnest(['avg_assessed_value', 'avg_monthly_incidents', 'avg_violent_pct',
           'flood_zone_pct',
                   'housing_cost_burden', 'median_income', 'vacancy_rate']) AS metric
), long AS (
    SELECT neighborhood, metric, value
    FROM neighborhood_summary
    UNPIVOT (value FOR metric IN (avg_assessed_value, avg_monthly_incidents, avg_violent_pct,
                                  flood_zone_pct, housing_cost_burden, median_income, vacancy_rate))
), paired AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.value AS x, b.value AS y,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM long a
    JOIN long b ON a.neighborhood = b.neighborhood AND a.metric < b.metric
    WINDOW by_x AS (PARTITION BY a.metric, b.metric ORDER BY a.value),
           by_y AS (PARTITION BY a.metric, b.metric ORDER BY b.value)
)
SELECT a.metric AS metric_a, b.metric AS metric_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM names a
JOIN names b ON a.metric < b.metric
LEFT JOIN paired p ON p.metric_a = a.metric AND p.metric_b = b.metric
GROUP BY a.metric, b.metric
