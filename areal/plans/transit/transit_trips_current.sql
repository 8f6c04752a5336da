SELECT agency, fetched_at,
       nullif(cells[list_position(header, 'route_id')], '') AS route_id,
       nullif(cells[list_position(header, 'service_id')], '') AS service_id,
       nullif(cells[list_position(header, 'trip_id')], '') AS trip_id,
       nullif(cells[list_position(header, 'trip_headsign')], '') AS trip_headsign,
       nullif(cells[list_position(header, 'trip_short_name')], '') AS trip_short_name,
       nullif(cells[list_position(header, 'direction_id')], '') AS direction_id,
       nullif(cells[list_position(header, 'block_id')], '') AS block_id,
       nullif(cells[list_position(header, 'shape_id')], '') AS shape_id,
       nullif(cells[list_position(header, 'wheelchair_accessible')], '') AS wheelchair_accessible,
       nullif(cells[list_position(header, 'bikes_allowed')], '') AS bikes_allowed
FROM current_feed_records
WHERE member_name = 'trips.txt'
