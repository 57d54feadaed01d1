-- Unified trips with a plausible meter reading, for-hire trips exempt.
SELECT * FROM unified_trips
WHERE trip_type = 'fhv' OR (trip_distance > 0 AND fare_amount >= 0 AND total_amount > 0)
