-- Unified trips with a 2025 pickup.
SELECT * FROM unified_trips
WHERE pickup_datetime IS NOT NULL
  AND pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'
