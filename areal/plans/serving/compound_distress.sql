SELECT *, len([s FOR s IN [crime_standing, vacancy_standing, income_standing]
    IF s >= 0.75])::INTEGER
              AS distress_count,
       least(crime_standing, vacancy_standing, income_standing) >= 0.75 AS compounded
FROM (SELECT neighborhood,
             percent_rank() OVER (ORDER BY avg_monthly_incidents) AS crime_standing,
             percent_rank() OVER (ORDER BY vacancy_rate) AS vacancy_standing,
             percent_rank() OVER (ORDER BY median_income DESC) AS income_standing
      FROM neighborhood_summary
      WHERE vacancy_rate IS NOT NULL)
