-- Unified trips without a dropoff, or lasting 1 to 86,400 whole seconds.
SELECT * FROM unified_trips
WHERE dropoff_datetime IS NULL
   OR ((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 > 0
       AND (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 <= 86400)
