-- For-hire trips without zones, by dispatching base.
WITH bases AS (
  SELECT nullif(upper(trim(dispatching_base_num, E' \t\n\r')), '') AS base, COUNT(*) AS trips,
         COUNT(*) - COUNT(PUlocationID) AS null_pickup,
         COUNT(*) - COUNT(DOlocationID) AS null_dropoff,
         COUNT(*) - COUNT(PUlocationID + DOlocationID) AS null_location
  FROM fhv_trips
  GROUP BY 1
)
SELECT *,
       CAST(round(CAST(100 * null_location AS DECIMAL(18, 6)) / trips, 2) AS DOUBLE) AS gap_pct,
       CAST(round(100 * null_location / nullif((SELECT SUM(null_location) FROM bases), 0), 2) AS DOUBLE) AS pct_of_all_gaps
FROM bases
