WITH means AS (
    SELECT site, obs_date, station_role, avg(tmax_c) AS tmax_c, avg(tmin_c) AS tmin_c, avg(prcp)
        AS prcp
    FROM weather_days
    GROUP BY ALL
), calendar AS (
    SELECT site,
           unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM means
    WHERE station_role = 'main'
    GROUP BY site
)
SELECT c.site, c.obs_date, coalesce(m.tmax_c, h.tmax_c) AS tmax_c,
       coalesce(m.tmin_c, h.tmin_c) AS tmin_c, coalesce(m.prcp, h.prcp) AS prcp,
       CASE WHEN m.tmax_c IS NOT NULL THEN 'main' WHEN h.tmax_c IS NOT NULL THEN 'helper'
            ELSE 'none' END AS tmax_source,
       CASE WHEN m.tmin_c IS NOT NULL THEN 'main' WHEN h.tmin_c IS NOT NULL THEN 'helper'
            ELSE 'none' END AS tmin_source,
       CASE WHEN m.prcp IS NOT NULL THEN 'main' WHEN h.prcp IS NOT NULL THEN 'helper'
            ELSE 'none' END AS prcp_source
FROM calendar c
LEFT JOIN means m ON m.site = c.site AND m.obs_date = c.obs_date AND m.station_role = 'main'
LEFT JOIN means h ON h.site = c.site AND h.obs_date = c.obs_date AND h.station_role = 'helper'
