SELECT official_name AS neighborhood, occurred_on - dayofweek(occurred_on)::INTEGER AS week_start,
       count(DISTINCT (agency, incident_id)) AS incident_count
FROM standard_incidents
WHERE counted AND incident_id IS NOT NULL AND occurred_on IS NOT NULL
GROUP BY official_name, week_start
