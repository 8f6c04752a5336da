WITH totals AS (
    SELECT file_year, file_month, sum(total_incidents)::BIGINT AS total_incidents,
           sum(violent_count)::BIGINT AS violent_count, sum(property_count)::BIGINT
               AS property_count,
           sum(drug_count)::BIGINT AS drug_count, sum(other_count)::BIGINT AS other_count
    FROM crime_months
    GROUP BY file_year, file_month
)
SELECT m.*, m.total_incidents - p.total_incidents AS change_from_previous
FROM totals m
LEFT JOIN totals p ON p.file_year * 12 + p.file_month = m.file_year * 12 + m.file_month - 1
