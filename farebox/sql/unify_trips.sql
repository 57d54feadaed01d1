-- The bag of all unified trips.
SELECT * FROM unified_trips
