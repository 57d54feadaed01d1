-- Unified trips with the duration in minutes (whole seconds / 60).
SELECT f.*,
       CAST((epoch_us(f.dropoff_datetime) - epoch_us(f.pickup_datetime)) // 1000000 AS DOUBLE) / 60.0
           AS trip_duration_min
FROM unified_trips f
