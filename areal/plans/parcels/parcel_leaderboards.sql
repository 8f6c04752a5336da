SELECT board,
       (row_number() OVER (PARTITION BY board ORDER BY metric DESC, neighborhood_name))::INTEGER
           AS list_position,
       neighborhood_name, total_parcels, vacant_parcels, vacancy_rate, avg_assessed_value,
       avg_appraised_value
FROM (SELECT *, unnest(['vacancy', 'value']) AS board,
             unnest([vacancy_rate, avg_assessed_value]) AS metric
      FROM parcel_features)
WHERE metric IS NOT NULL
QUALIFY list_position <= 15
