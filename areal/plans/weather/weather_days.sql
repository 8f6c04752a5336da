-- The winning record of each station day, typed, with the page it is from.
WITH pages AS (
    SELECT * EXCLUDE (body), json_extract(body, '$[*]') AS records
    FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM weather_pages)
    WHERE json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
), typed AS (
    SELECT *, record ->> 'STATION' AS station_id,
           CASE WHEN regexp_full_match(record ->> 'DATE', '\d{4}-\d\d-\d\d')
                 AND (record ->> 'DATE') >= '0001'
                THEN try_cast(record ->> 'DATE' AS DATE) END AS obs_date,
           [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN [regexp_replace(c, '^[[:space:]]+|[[:space:]]+$', '', 'g')
                      FOR c IN json_extract_string(
                          record, ['TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD', 'AWND'])]] AS measures
    FROM (SELECT * EXCLUDE (records), unnest(records) AS record,
                 generate_subscripts(records, 1) AS place
          FROM pages)
)
SELECT station_id, obs_date, year(obs_date)::INTEGER AS obs_year,
       month(obs_date)::INTEGER AS obs_month, measures[1] AS tmax_c, measures[2] AS tmin_c,
       measures[1] * 9 / 5 + 32 AS tmax_f, measures[2] * 9 / 5 + 32 AS tmin_f,
       measures[3] AS prcp, measures[4] AS snow, measures[5] AS snwd, measures[6] AS awnd,
       site, station_role, page_id
FROM typed
WHERE station_id != '' AND obs_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id, obs_date ORDER BY fetched_at DESC, page_id DESC, place DESC)
