SELECT agency, fetched_at,
       nullif(cells[list_position(header, 'stop_id')], '') AS stop_id,
       nullif(cells[list_position(header, 'stop_name')], '') AS stop_name,
       nullif(cells[list_position(header, 'stop_lat')], '') AS stop_lat,
       nullif(cells[list_position(header, 'stop_lon')], '') AS stop_lon,
       nullif(cells[list_position(header, 'stop_code')], '') AS stop_code,
       nullif(cells[list_position(header, 'stop_desc')], '') AS stop_desc,
       nullif(cells[list_position(header, 'zone_id')], '') AS zone_id,
       nullif(cells[list_position(header, 'stop_url')], '') AS stop_url,
       nullif(cells[list_position(header, 'location_type')], '') AS location_type,
       nullif(cells[list_position(header, 'parent_station')], '') AS parent_station,
       nullif(cells[list_position(header, 'wheelchair_boarding')], '') AS wheelchair_boarding
FROM current_feed_records
WHERE member_name = 'stops.txt'
