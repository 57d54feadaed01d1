-- All raw trips in the 25-column unified layout (DuckDB).
-- NaN counts as NULL (tested on its text, which Parquet statistics cannot fold
-- away); floating counts round half away from zero.
SELECT 'yellow' AS trip_type, VendorID AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, CASE WHEN CAST(trip_distance AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE trip_distance END AS trip_distance,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       RatecodeID AS rate_code_id, store_and_fwd_flag, payment_type,
       CASE WHEN CAST(fare_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fare_amount END AS fare_amount, CASE WHEN CAST(extra AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE extra END AS extra,
       CASE WHEN CAST(mta_tax AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE mta_tax END AS mta_tax, CASE WHEN CAST(tip_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE tip_amount END AS tip_amount,
       CASE WHEN CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE tolls_amount END AS tolls_amount,
       CASE WHEN CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
       CASE WHEN CAST(total_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE total_amount END AS total_amount,
       CASE WHEN CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
       CASE WHEN CAST(Airport_fee AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Airport_fee END AS airport_fee,
       CASE WHEN CAST(cbd_congestion_fee AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cbd_congestion_fee END AS cbd_congestion_fee,
       CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS BIGINT) AS sr_flag,
       CAST(NULL AS VARCHAR) AS dispatching_base_num, CAST(NULL AS VARCHAR) AS affiliated_base_number
FROM yellow_trips
UNION ALL
SELECT 'yellow', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN CAST(round(passenger_count) AS BIGINT) END,
       CASE WHEN CAST(trip_distance AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE trip_distance END, PULocationID, DOLocationID,
       CASE WHEN CAST(RatecodeID AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN CAST(round(RatecodeID) AS BIGINT) END,
       store_and_fwd_flag, payment_type,
       CASE WHEN CAST(fare_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fare_amount END, CASE WHEN CAST(extra AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE extra END, CASE WHEN CAST(mta_tax AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE mta_tax END,
       CASE WHEN CAST(tip_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE tip_amount END, CASE WHEN CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE tolls_amount END,
       CASE WHEN CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE improvement_surcharge END, CASE WHEN CAST(total_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE total_amount END,
       CASE WHEN CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE congestion_surcharge END, CASE WHEN CAST(Airport_fee AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Airport_fee END,
       CASE WHEN CAST(cbd_congestion_fee AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cbd_congestion_fee END,
       CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM yellow_trips_float
UNION ALL
SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       passenger_count, CASE WHEN CAST(trip_distance AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE trip_distance END, PULocationID, DOLocationID,
       RatecodeID, store_and_fwd_flag, payment_type,
       CASE WHEN CAST(fare_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fare_amount END, CASE WHEN CAST(extra AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE extra END, CASE WHEN CAST(mta_tax AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE mta_tax END,
       CASE WHEN CAST(tip_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE tip_amount END, CASE WHEN CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE tolls_amount END,
       CASE WHEN CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE improvement_surcharge END, CASE WHEN CAST(total_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE total_amount END,
       CASE WHEN CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE congestion_surcharge END, CAST(NULL AS DOUBLE),
       CASE WHEN CAST(cbd_congestion_fee AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cbd_congestion_fee END, CASE WHEN CAST(ehail_fee AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE ehail_fee END,
       CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM green_trips
UNION ALL
SELECT 'fhv', CAST(NULL AS BIGINT), pickup_datetime, dropOff_datetime,
       CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), PUlocationID, DOlocationID,
       CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       SR_Flag, dispatching_base_num, Affiliated_base_number
FROM fhv_trips
