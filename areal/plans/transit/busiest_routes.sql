SELECT (row_number() OVER (ORDER BY trip_count DESC, agency, route_id))::INTEGER AS list_position,
       agency, route_id,
       (SELECT min(r.route_long_name) FROM transit_routes_current r
        WHERE r.agency = t.agency AND r.route_id = t.route_id) AS route_long_name,
       trip_count
FROM (SELECT agency, route_id, count(*) AS trip_count
      FROM transit_trips_current
      WHERE route_id IS NOT NULL
      GROUP BY ALL) t
QUALIFY list_position <= 20
