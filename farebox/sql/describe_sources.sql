-- Columns of every raw source with Spark's type names.
SELECT CASE table_name WHEN 'yellow_trips' THEN 'yellow' WHEN 'yellow_trips_float' THEN 'yellow_float'
                       WHEN 'green_trips' THEN 'green' WHEN 'fhv_trips' THEN 'fhv' ELSE 'zones' END AS src,
       column_name,
       CAST(ordinal_position AS BIGINT) AS ordinal_position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP_NS' THEN 'timestamp_ntz'
                      WHEN 'TIMESTAMP_US' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('yellow_trips', 'yellow_trips_float', 'green_trips', 'fhv_trips', 'taxi_zones')
