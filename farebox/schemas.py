"""Column layouts of the raw feeds, the unified trip bag and the analytical table.

The raw layouts are the physical schemas the monthly files deliver; the unified
layout is the one schema every feed is conformed to; the analytical layout is
the unified layout plus zone, calendar and behaviour columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Unified trip columns, in order, with their Spark types.
UNIFIED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("trip_type", T.StringType()),
    ("vendor_id", T.LongType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("pu_location_id", T.LongType()),
    ("do_location_id", T.LongType()),
    ("rate_code_id", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
    ("ehail_fee", T.DoubleType()),
    ("sr_flag", T.LongType()),
    ("dispatching_base_num", T.StringType()),
    ("affiliated_base_number", T.StringType()),
]
UNIFIED_NAMES = [name for name, _ in UNIFIED_COLUMNS]

ZONE_COLUMNS = [
    ("pickup_borough", T.StringType()),
    ("pickup_zone", T.StringType()),
    ("pickup_service_zone", T.StringType()),
    ("dropoff_borough", T.StringType()),
    ("dropoff_zone", T.StringType()),
    ("dropoff_service_zone", T.StringType()),
]
CALENDAR_COLUMNS = [
    ("pickup_date", T.DateType()),
    ("pickup_year", T.LongType()),
    ("pickup_month", T.LongType()),
    ("pickup_dayofweek", T.LongType()),
    ("pickup_dayname", T.StringType()),
    ("pickup_hour", T.LongType()),
    ("day_type", T.StringType()),
]
BEHAVIOUR_COLUMNS = [
    ("trip_duration_min", T.DoubleType()),
    ("tip_rate", T.DoubleType()),
]
ANALYTICAL_COLUMNS = UNIFIED_COLUMNS + ZONE_COLUMNS + CALENDAR_COLUMNS + BEHAVIOUR_COLUMNS
ANALYTICAL_NAMES = [name for name, _ in ANALYTICAL_COLUMNS]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


UNIFIED_SCHEMA = struct_of(UNIFIED_COLUMNS)
ANALYTICAL_SCHEMA = struct_of(ANALYTICAL_COLUMNS)

# Raw layouts as the feeds deliver them (names keep the feeds' own casing).
YELLOW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]
GREEN_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("lpep_pickup_datetime", T.TimestampNTZType()),
    ("lpep_dropoff_datetime", T.TimestampNTZType()),
    ("store_and_fwd_flag", T.StringType()),
    ("RatecodeID", T.LongType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("ehail_fee", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_type", T.LongType()),
    ("trip_type", T.LongType()),
    ("congestion_surcharge", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]
FHV_COLUMNS: list[tuple[str, T.DataType]] = [
    ("dispatching_base_num", T.StringType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropOff_datetime", T.TimestampNTZType()),
    ("PUlocationID", T.LongType()),
    ("DOlocationID", T.LongType()),
    ("SR_Flag", T.LongType()),
    ("Affiliated_base_number", T.StringType()),
]
ZONE_LOOKUP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("LocationID", T.LongType()),
    ("Borough", T.StringType()),
    ("Zone", T.StringType()),
    ("service_zone", T.StringType()),
]
YELLOW_SCHEMA = struct_of(YELLOW_COLUMNS)
GREEN_SCHEMA = struct_of(GREEN_COLUMNS)
FHV_SCHEMA = struct_of(FHV_COLUMNS)
ZONE_LOOKUP_SCHEMA = struct_of(ZONE_LOOKUP_COLUMNS)

# Unified column <- feed column, for the columns whose names differ from the
# unified name; every other unified column present in a feed is matched by
# name, ignoring case.  Unified columns a feed lacks become typed NULLs.
YELLOW_RENAMES = {
    "vendor_id": "VendorID",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
    "rate_code_id": "RatecodeID",
    "airport_fee": "Airport_fee",
}
GREEN_RENAMES = {
    "vendor_id": "VendorID",
    "pickup_datetime": "lpep_pickup_datetime",
    "dropoff_datetime": "lpep_dropoff_datetime",
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
    "rate_code_id": "RatecodeID",
}
FHV_RENAMES = {
    "pickup_datetime": "pickup_datetime",
    "dropoff_datetime": "dropOff_datetime",
    "pu_location_id": "PUlocationID",
    "do_location_id": "DOlocationID",
    "sr_flag": "SR_Flag",
    "dispatching_base_num": "dispatching_base_num",
    "affiliated_base_number": "Affiliated_base_number",
}
# Unified columns each feed does not carry (typed NULL in the unified bag).
YELLOW_ABSENT = {"ehail_fee", "sr_flag", "dispatching_base_num", "affiliated_base_number"}
GREEN_ABSENT = {"airport_fee", "sr_flag", "dispatching_base_num", "affiliated_base_number"}
FHV_PRESENT = set(FHV_RENAMES)

METERED_TYPES = ("yellow", "green")
TRIP_TYPES = ("yellow", "green", "fhv")
