-- Per feed: rows and bad-row counters before cleaning.
SELECT trip_type,
       COUNT(*) AS rows_total,
       COUNT(*) FILTER (WHERE pu_location_id IS NULL OR do_location_id IS NULL) AS null_location,
       COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup_ts,
       COUNT(*) FILTER (WHERE pickup_datetime IS NOT NULL
                          AND (pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
                               OR pickup_datetime >= TIMESTAMP '2026-01-01 00:00:00')) AS pickup_outside_2025,
       COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
       COUNT(*) FILTER (WHERE (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 60000000 > 1440)
           AS duration_over_24h
FROM unified_trips
GROUP BY trip_type
ORDER BY trip_type
