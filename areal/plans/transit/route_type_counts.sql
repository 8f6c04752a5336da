SELECT agency, route_type, count(*) FILTER (is_route) AS route_count,
       count(*) FILTER (NOT is_route) AS trip_count
FROM (SELECT agency, route_type, true AS is_route FROM transit_routes_current
      UNION ALL
      SELECT agency, (SELECT min(r.route_type) FROM transit_routes_current r
                      WHERE r.agency = t.agency AND r.route_id = t.route_id), false
      FROM transit_trips_current t)
GROUP BY ALL
