SELECT vacantland, is_vacant_flag, count(*) AS record_count
FROM parcel_labels
GROUP BY ALL
