-- Figures are taken as whole ten-billionths and scores as whole tenths, to round exactly.
WITH merits AS (
    SELECT neighborhood, unnest([1, 2, 3, 4]) AS place,
           (unnest([-avg_monthly_incidents, -vacancy_rate, median_income, -flood_zone_pct])
                ::VARCHAR::DECIMAL(26, 10) * 10000000000)::HUGEINT AS merit
    FROM neighborhood_summary
), ranged AS (
    SELECT *, merit - min(merit) OVER metric AS ahead,
           max(merit) OVER metric - min(merit) OVER metric AS width
    FROM merits
    WINDOW metric AS (PARTITION BY place)
), scores AS (
    SELECT neighborhood,
           list(CASE WHEN merit IS NULL THEN NULL WHEN width = 0 THEN 500
                     ELSE (2000 * ahead + width) // (2 * width) END ORDER BY place) AS tenths
    FROM ranged
    GROUP BY neighborhood
)
SELECT s.*, tenths[1] / 10 AS safety_score, tenths[2] / 10 AS vacancy_score,
       tenths[3] / 10 AS income_score, tenths[4] / 10 AS flood_score,
       (tenths[1] + tenths[2] + tenths[3] + tenths[4] + 2) // 4 / 10 AS livability_score,
       CASE WHEN livability_score IS NOT NULL
            THEN rank() OVER (ORDER BY livability_score DESC NULLS LAST) END AS livability_rank
FROM neighborhood_summary s
JOIN scores USING (neighborhood)
