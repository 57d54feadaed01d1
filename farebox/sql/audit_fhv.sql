-- For-hire rows lacking a dropoff time or location.
SELECT COUNT(*) AS fhv_rows,
       COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) AS fhv_null_dropoff,
       COUNT(*) FILTER (WHERE do_location_id IS NULL) AS fhv_null_dolocation
FROM unified_trips
WHERE trip_type = 'fhv'
