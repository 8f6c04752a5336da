SELECT parcel_id,
       CASE WHEN regexp_full_match(code, '\d{1,18}') THEN code::BIGINT END AS neighborhood_id,
       coalesce(nhd_name, 'Unknown') AS neighborhood_name, vacantland,
       vacant::INTEGER AS is_vacant_flag
FROM land_parcels
