SELECT agency, incident_id, crime_code, occurred_date, neighborhood, ucr_category, is_crime,
       is_unfounded, file_year, file_month,
       count(*) OVER (PARTITION BY agency, incident_id, crime_code) AS version_count
FROM incidents
WHERE incident_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY agency, incident_id, crime_code
    ORDER BY file_year DESC, file_month DESC, ingested_at DESC,
             is_supplemented IS NOT DISTINCT FROM 'Yes' DESC,
             occurred_date DESC NULLS LAST, neighborhood DESC NULLS LAST,
             ucr_category DESC NULLS LAST, is_crime DESC NULLS LAST, is_unfounded DESC NULLS LAST)
