-- For-hire bases at work on each date of 2025, in the 28 days up to it, and for the first time.
WITH base_days AS (
  SELECT nullif(upper(trim(dispatching_base_num, E' \t\n\r')), '') AS base, CAST(pickup_datetime AS DATE) AS day
  FROM fhv_trips
  WHERE year(pickup_datetime) = 2025
),
debuts AS (SELECT base, MIN(day) AS debut FROM base_days GROUP BY base),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS pickup_date)
SELECT pickup_date,
       COUNT(*) FILTER (day = pickup_date) AS trips,
       COUNT(DISTINCT base) FILTER (day = pickup_date) AS active_bases,
       COUNT(DISTINCT base) AS recent_bases,
       COUNT(DISTINCT base) FILTER (debut = pickup_date) AS new_bases
FROM days
LEFT JOIN (base_days LEFT JOIN debuts USING (base)) ON day BETWEEN pickup_date - 27 AND pickup_date
GROUP BY pickup_date
