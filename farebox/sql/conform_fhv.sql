-- For-hire feed in the unified layout.
SELECT * FROM unified_trips WHERE trip_type = 'fhv'
