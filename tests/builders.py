"""Small raw feeds built row by row for unit tests.

Every row is made up for the tests; defaults describe one ordinary yellow trip
(Monday 2025-03-03 08:00:00, 600 s, zone 4 to zone 2, 2.0 miles, fare 10,
tip 2, total 13.5, card, one passenger).
"""

from __future__ import annotations

import datetime as dt

from farebox.schemas import FHV_SCHEMA, GREEN_SCHEMA, YELLOW_SCHEMA, ZONE_LOOKUP_SCHEMA

PICKUP = dt.datetime(2025, 3, 3, 8, 0, 0)

YELLOW_BASE = {
    "VendorID": 2,
    "tpep_pickup_datetime": PICKUP,
    "tpep_dropoff_datetime": PICKUP + dt.timedelta(seconds=600),
    "passenger_count": 1,
    "trip_distance": 2.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 4,
    "DOLocationID": 2,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.5,
    "total_amount": 13.5,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.75,
}

FHV_BASE = {
    "dispatching_base_num": "B00001",
    "pickup_datetime": PICKUP,
    "dropOff_datetime": PICKUP + dt.timedelta(seconds=600),
    "PUlocationID": None,
    "DOlocationID": None,
    "SR_Flag": None,
    "Affiliated_base_number": "B00001",
}

# A zone lookup with repeated names (ids 5 and 6 share one) and placeholders.
ZONES = [
    (1, "Westport", "Airfield", "Airfield Zone"),
    (2, "Central", "Harbor Point", "Core Zone"),
    (3, "Northfield", "Elm Park", "Outer Zone"),
    (4, "Central", "Market Square", "Core Zone"),
    (5, "Riverside", "Twin Mills", "Outer Zone"),
    (6, "Eastmoor", "Twin Mills", "Outer Zone"),
    (264, "Unknown", "N/A", "N/A"),
    (265, None, "Outside Region", None),
]


def yellow(spark, *changes: dict, pickup_shift: dt.timedelta | None = None):
    rows = []
    for ch in changes:
        row = dict(YELLOW_BASE)
        if "duration" in ch:
            ch = dict(ch)
            secs = ch.pop("duration")
            row["tpep_dropoff_datetime"] = (
                None if secs is None else (ch.get("tpep_pickup_datetime") or row["tpep_pickup_datetime"]) + dt.timedelta(seconds=secs)
            )
        row.update(ch)
        if "tpep_pickup_datetime" in ch and "tpep_dropoff_datetime" not in ch and row["tpep_pickup_datetime"] is not None and "duration" not in ch:
            row["tpep_dropoff_datetime"] = row["tpep_pickup_datetime"] + dt.timedelta(seconds=600)
        rows.append(tuple(row[f.name] for f in YELLOW_SCHEMA.fields))
    return spark.createDataFrame(rows, YELLOW_SCHEMA)


def green(spark, *changes: dict):
    base = {
        "VendorID": 2, "lpep_pickup_datetime": PICKUP, "lpep_dropoff_datetime": PICKUP + dt.timedelta(seconds=600),
        "store_and_fwd_flag": "N", "RatecodeID": 1, "PULocationID": 4, "DOLocationID": 2, "passenger_count": 1,
        "trip_distance": 2.0, "fare_amount": 10.0, "extra": 0.5, "mta_tax": 0.5, "tip_amount": 2.0,
        "tolls_amount": 0.0, "ehail_fee": None, "improvement_surcharge": 0.5, "total_amount": 13.5,
        "payment_type": 1, "trip_type": 1, "congestion_surcharge": 0.0, "cbd_congestion_fee": 0.0,
    }
    rows = []
    for ch in changes:
        row = dict(base)
        row.update(ch)
        rows.append(tuple(row[f.name] for f in GREEN_SCHEMA.fields))
    return spark.createDataFrame(rows, GREEN_SCHEMA)


def fhv(spark, *changes: dict):
    rows = []
    for ch in changes:
        row = dict(FHV_BASE)
        row.update(ch)
        rows.append(tuple(row[f.name] for f in FHV_SCHEMA.fields))
    return spark.createDataFrame(rows, FHV_SCHEMA)


def zones(spark):
    return spark.createDataFrame(ZONES, ZONE_LOOKUP_SCHEMA)
