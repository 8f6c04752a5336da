SELECT neighborhood, total_incidents, avg_monthly_incidents, safety_score, livability_score,
       livability_rank
FROM livability_ranking
