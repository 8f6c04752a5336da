SELECT incident_id, occurred_date, occurred_on::VARCHAR AS occurred_date_iso,
       (dayofweek(occurred_on) + 1)::INTEGER AS day_of_week,
       ucr_category, crime_type, official_name AS neighborhood
FROM standard_incidents
