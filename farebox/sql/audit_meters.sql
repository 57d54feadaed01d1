-- Per metered feed: meter counters before cleaning.
SELECT trip_type,
       COUNT(*) AS rows_total,
       COUNT(*) FILTER (WHERE trip_distance <= 0) AS distance_zero_or_neg,
       COUNT(*) FILTER (WHERE trip_distance > 100) AS distance_over_100mi,
       COUNT(*) FILTER (WHERE fare_amount < 0) AS fare_negative,
       COUNT(*) FILTER (WHERE total_amount <= 0) AS total_zero_or_neg,
       COUNT(*) FILTER (WHERE passenger_count = 0) AS passenger_zero
FROM unified_trips
WHERE trip_type IN ('yellow', 'green')
GROUP BY trip_type
ORDER BY trip_type
