-- The raw tables registered in the namespace, with their row counts.
SELECT 'farebox' AS namespace, 'yellow_trips' AS table_name, COUNT(*) AS num_rows FROM yellow_trips
UNION ALL SELECT 'farebox', 'yellow_trips_float', COUNT(*) FROM yellow_trips_float
UNION ALL SELECT 'farebox', 'green_trips', COUNT(*) FROM green_trips
UNION ALL SELECT 'farebox', 'fhv_trips', COUNT(*) FROM fhv_trips
UNION ALL SELECT 'farebox', 'taxi_zones', COUNT(*) FROM taxi_zones
