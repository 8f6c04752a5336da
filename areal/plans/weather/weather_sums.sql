-- Per station, and pooled under a null id: figures cut to whole millionths, to round exactly.
WITH exact AS (
    SELECT station_id, [(value * 1000000)::BIGINT
                        FOR value IN [tmax_c, tmin_c, tmax_f, tmin_f, prcp, snow]] AS m
    FROM weather_days
)
SELECT station_id, count(*) AS day_count,
       sum(m[1]) // nullif(count(m[1]), 0) AS tmax_c, sum(m[2]) // nullif(count(m[2]), 0) AS tmin_c,
       sum(m[3]) // nullif(count(m[3]), 0) AS tmax_f, sum(m[4]) // nullif(count(m[4]), 0) AS tmin_f,
       sum(m[5]) // nullif(count(m[5]), 0) AS prcp,
       max(m[5]) AS max_prcp, max(m[6]) AS max_snow, sum(m[6]) AS total_snow
FROM exact
GROUP BY ROLLUP (station_id)
