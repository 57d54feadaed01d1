-- The SQL names given to the raw feeds, the lookup and the unified trips, with row counts.
SELECT 'yellow_trips' AS view_name, (SELECT COUNT(*) FROM yellow_trips) + (SELECT COUNT(*) FROM yellow_trips_float) AS num_rows
UNION ALL SELECT 'green_trips', COUNT(*) FROM green_trips
UNION ALL SELECT 'fhv_trips', COUNT(*) FROM fhv_trips
UNION ALL SELECT 'taxi_zones', COUNT(*) FROM taxi_zones
UNION ALL SELECT 'unified_trips', COUNT(*) FROM unified_trips
