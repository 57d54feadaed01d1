-- The whole audit over pickups in March 2025, one row per feed.
SELECT trip_type,
       COUNT(*) AS rows_total,
       COUNT(*) FILTER (WHERE pu_location_id IS NULL OR do_location_id IS NULL) AS null_location,
       COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup_ts,
       COUNT(*) FILTER (WHERE pickup_datetime IS NOT NULL
                          AND (pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
                               OR pickup_datetime >= TIMESTAMP '2026-01-01 00:00:00')) AS pickup_outside_2025,
       COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
       COUNT(*) FILTER (WHERE (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 60000000 > 1440)
           AS duration_over_24h,
       CASE WHEN trip_type <> 'fhv' THEN COUNT(*) FILTER (WHERE trip_distance <= 0) END AS distance_zero_or_neg,
       CASE WHEN trip_type <> 'fhv' THEN COUNT(*) FILTER (WHERE trip_distance > 100) END AS distance_over_100mi,
       CASE WHEN trip_type <> 'fhv' THEN COUNT(*) FILTER (WHERE fare_amount < 0) END AS fare_negative,
       CASE WHEN trip_type <> 'fhv' THEN COUNT(*) FILTER (WHERE total_amount <= 0) END AS total_zero_or_neg,
       CASE WHEN trip_type <> 'fhv' THEN COUNT(*) FILTER (WHERE passenger_count = 0) END AS passenger_zero,
       CASE WHEN trip_type = 'fhv' THEN COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) END AS fhv_null_dropoff,
       CASE WHEN trip_type = 'fhv' THEN COUNT(*) FILTER (WHERE do_location_id IS NULL) END AS fhv_null_dolocation
FROM unified_trips
WHERE pickup_datetime >= TIMESTAMP '2025-03-01 00:00:00' AND pickup_datetime < TIMESTAMP '2025-04-01 00:00:00'
GROUP BY trip_type
ORDER BY trip_type
