SELECT agency, fetched_at,
       nullif(cells[list_position(header, 'route_id')], '') AS route_id,
       nullif(cells[list_position(header, 'route_short_name')], '') AS route_short_name,
       nullif(cells[list_position(header, 'route_long_name')], '') AS route_long_name,
       nullif(cells[list_position(header, 'route_type')], '') AS route_type,
       nullif(cells[list_position(header, 'agency_id')], '') AS agency_id,
       nullif(cells[list_position(header, 'route_desc')], '') AS route_desc,
       nullif(cells[list_position(header, 'route_url')], '') AS route_url,
       nullif(cells[list_position(header, 'route_color')], '') AS route_color,
       nullif(cells[list_position(header, 'route_text_color')], '') AS route_text_color
FROM current_feed_records
WHERE member_name = 'routes.txt'
