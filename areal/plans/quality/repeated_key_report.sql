WITH keyed AS (
    SELECT 'incidents' AS table_name, incident_id AS key_value, to_json(t) AS version
        FROM incidents t
    UNION ALL
    SELECT table_name,
           nullif(nullif(regexp_replace(handle, '^[[:space:]]+|[[:space:]]+$', '', 'g'), ''),
               'nan'),
           version
    FROM (SELECT 'land_records' AS table_name, handle, to_json(t) AS version FROM land_records t
          UNION ALL
          SELECT 'parcel_shapes', handle, to_json(t) FROM parcel_shapes t)
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT version) AS version_count
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
