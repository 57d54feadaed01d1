-- Unified trips with tip / fare.
SELECT f.*, f.tip_amount / NULLIF(f.fare_amount, 0) AS tip_rate FROM unified_trips f
