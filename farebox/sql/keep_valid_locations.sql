-- Unified trips with both location ids, for-hire trips exempt.
SELECT * FROM unified_trips
WHERE trip_type = 'fhv' OR (pu_location_id IS NOT NULL AND do_location_id IS NOT NULL)
