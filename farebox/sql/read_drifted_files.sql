-- Both yellow tables in the feed's own 20 columns, counts as bigint.
SELECT * FROM yellow_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN CAST(round(passenger_count) AS BIGINT) END,
       trip_distance,
       CASE WHEN CAST(RatecodeID AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN CAST(round(RatecodeID) AS BIGINT) END,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee, cbd_congestion_fee
FROM yellow_trips_float
