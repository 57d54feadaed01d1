-- Unified trips with calendar parts of the pickup.
SELECT f.*,
       CAST(f.pickup_datetime AS DATE) AS pickup_date,
       CAST(year(f.pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(f.pickup_datetime) AS BIGINT) AS pickup_month,
       CAST(dayofweek(f.pickup_datetime) + 1 AS BIGINT) AS pickup_dayofweek,
       dayname(f.pickup_datetime) AS pickup_dayname,
       CAST(hour(f.pickup_datetime) AS BIGINT) AS pickup_hour,
       CASE WHEN dayofweek(f.pickup_datetime) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type
FROM unified_trips f
