-- Unified trips the build drops, with the first rule each fails.
WITH labelled AS (
  SELECT f.*,
    CASE
      WHEN NOT (pickup_datetime IS NOT NULL AND pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
                AND pickup_datetime < TIMESTAMP '2026-01-01 00:00:00') THEN 'pickup_year'
      WHEN NOT (trip_type = 'fhv' OR (pu_location_id IS NOT NULL AND do_location_id IS NOT NULL)) THEN 'location'
      WHEN NOT COALESCE(dropoff_datetime IS NULL
                OR ((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 > 0
                    AND (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 <= 86400), FALSE)
        THEN 'duration'
      WHEN NOT (trip_type = 'fhv'
                OR COALESCE(trip_distance > 0 AND fare_amount >= 0 AND total_amount > 0, FALSE)) THEN 'meter'
    END AS reject_reason
  FROM unified_trips f
)
SELECT * FROM labelled WHERE reject_reason IS NOT NULL
