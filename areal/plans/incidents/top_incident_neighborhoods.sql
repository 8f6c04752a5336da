SELECT (row_number() OVER (ORDER BY sum(total_incidents) DESC, neighborhood NULLS LAST))::INTEGER
           AS list_position,
       neighborhood, sum(total_incidents)::BIGINT AS total_incidents
FROM crime_months
GROUP BY neighborhood
QUALIFY list_position <= 15
