SELECT page_id, site, station_role, page_offset,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       CASE WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
            THEN len([r FOR r IN json_extract(body, '$[*]')
                      IF ((r ->> 'STATION') != '' AND (r ->> 'DATE') >= '0001'
                          AND try_cast(r ->> 'DATE' AS DATE)::VARCHAR = (r ->> 'DATE'))
                              IS NOT TRUE])
       END::INTEGER AS unusable_records,
       unusable_records IS NULL AS is_unusable
FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM weather_pages)
WHERE is_unusable OR unusable_records > 0
