WITH scored AS (
    SELECT neighborhood, livability_rank, unnest(['equal', 'public_safety', 'economic'])
        AS scenario,
           (10 * (safety_score + vacancy_score + income_score + flood_score
                  + unnest([0, safety_score, income_score])))::BIGINT AS tenths,
           unnest([4, 5, 5]) AS weight
    FROM livability_ranking
    WHERE livability_score IS NOT NULL
)
SELECT scenario, neighborhood, (2 * tenths + weight) // (2 * weight) / 10 AS weighted_score,
       rank() OVER (PARTITION BY scenario ORDER BY weighted_score DESC) AS scenario_rank,
       livability_rank - scenario_rank AS rank_gain
FROM scored
