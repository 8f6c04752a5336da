WITH lags AS (
    SELECT agency,
           (file_year * 12 + file_month - year(occurred_on) * 12 - month(occurred_on))::INTEGER
               AS lag_months,
           count(*) AS row_count, count(*) FILTER (is_supplemented = 'Yes') AS supplement_rows
    FROM standard_incidents
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(o.row_count) FROM lags o WHERE o.agency = l.agency
           AND o.lag_months <= l.lag_months)
       / (SELECT sum(o.row_count) FROM lags o WHERE o.agency = l.agency AND o.lag_months
           IS NOT NULL)
           AS cumulative_share
FROM lags l
