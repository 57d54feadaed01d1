"""Analyses of small hand-made tables against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import fhv, green, yellow, zones
from farebox.operators import analyses as A
from farebox.operators import quality as Q
from farebox.operators import revenue as R
from farebox.operators import scoping as S
from farebox.operators.conform import unify_trips
from farebox.operators.enrich import add_zones
from farebox.plans.build import clean_without_zones, store_rejected_trips
from farebox.sources.feeds import TripSources

#: trip_type, pickup time, pickup borough and zone, dropoff borough and zone
TRIPS = [
    ("yellow", "2025-01-04 00:10", "North", "Mill", "South", "Dock"),
    ("yellow", "2025-01-04 09:00", "North", "Mill", "South", "Dock"),
    ("yellow", "2025-01-06 09:30", "North", "Hill", "North", "Mill"),
    ("green", "2025-02-03 09:59", "South", "Dock", "North", "Mill"),
    ("green", "2025-02-03 23:00", "South", "Dock", "South", "Dock"),
    ("fhv", "2025-02-03 23:59", None, None, "South", "Dock"),
]


@pytest.fixture(scope="module")
def trips(spark):
    rows = spark.createDataFrame(
        TRIPS, "trip_type string, at string, pickup_borough string, pickup_zone string, dropoff_borough string, dropoff_zone string"
    )
    at = F.col("at").cast("timestamp_ntz")
    weekend = F.dayofweek(at).isin(1, 7)
    return rows.select(
        "*",
        F.to_date(at).alias("pickup_date"),
        F.month(at).cast("long").alias("pickup_month"),
        F.hour(at).cast("long").alias("pickup_hour"),
        F.when(weekend, "weekend").otherwise("weekday").alias("day_type"),
    ).cache()


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_volumes_over_time(trips):
    assert sorted(rows(A.monthly_volume(trips))) == [(1, "yellow", 3), (2, "fhv", 1), (2, "green", 2)]
    assert rows(A.daily_volume(trips)) == [(dt.date(2025, 1, 4), 2), (dt.date(2025, 1, 6), 1), (dt.date(2025, 2, 3), 3)]
    assert rows(A.hourly_volume(trips)) == [(0, 1), (9, 3), (23, 2)]
    by_type = A.hourly_volume_by_day_type(trips)
    assert sorted(rows(by_type.select("day_type", "pickup_hour", "trips"))) == [("weekday", 9, 2), ("weekday", 23, 2), ("weekend", 0, 1), ("weekend", 9, 1)]


def test_busiest_places(trips):
    top = A.top_dropoff_zones(trips).collect()
    assert [(r["dropoff_zone"], r["trips"]) for r in top] == [("Dock", 4), ("Mill", 2)]
    pairs = A.top_borough_pairs(trips)
    assert rows(pairs) == [("North", "South", 2), ("North", "North", 1), ("South", "North", 1), ("South", "South", 1)]
    per_borough = S.top_pickup_zones_per_borough(trips).collect()
    assert [(r["pickup_borough"], r["pickup_zone"], r["trip_count"], r["rn"]) for r in per_borough] == [("North", "Mill", 2, 1), ("North", "Hill", 1, 2), ("South", "Dock", 2, 1)]


def test_listing_filters_orders_and_caps(trips):
    found = S.list_trips(trips.select("trip_type", "at"), "trip_type <> 'fhv'", [F.desc("at")], 2)
    assert rows(found) == [("green", "2025-02-03 23:00"), ("green", "2025-02-03 09:59")]


def test_zone_names_come_from_the_lookup(spark):
    u = unify_trips(yellow(spark, {"PULocationID": 3, "DOLocationID": 999}, {"PULocationID": None}), green(spark, {}).limit(0), fhv(spark, {}).limit(0))
    names = {r["LocationID"]: r["Zone"] for r in zones(spark).collect()}
    got = add_zones(u, zones(spark)).collect()
    assert len(got) == 2
    for r in got:
        assert (r["pickup_zone"], r["dropoff_zone"]) == (names.get(r["pu_location_id"]), names.get(r["do_location_id"]))


def test_ratio_of_zone_ends_rounds_ties_away_from_zero(spark):
    ends = spark.range(40).select(F.lit(1).alias("pu_location_id"), F.when(F.col("id") < 23, 1).alias("do_location_id"))
    lookup = spark.createDataFrame([(1, "Mill", "North")], "LocationID long, Zone string, Borough string")
    assert A.zone_imbalance(ends, lookup).first()["dropoff_to_pickup_ratio"] == 0.58  # 23 / 40


def test_daily_change_rounds_ties_away_from_zero(spark):
    days = spark.range(183).select(F.when(F.col("id") < 80, F.lit("2025-01-01")).otherwise(F.lit("2025-01-02")).cast("date").alias("pickup_date"))
    assert A.daily_swings(days).first()["pct_change"] == 28.8  # from 80 to 103


def test_shares_round_ties_away_from_zero(spark):
    types = spark.range(20_000).select(F.when(F.col("id") < 29, F.lit("green")).otherwise(F.lit("yellow")).alias("trip_type"))
    for report in (A.volume_by_type(types), Q.report_row_counts(types)):
        assert {r[0]: r[2] for r in report.collect()} == {"green": 0.15, "yellow": 99.86}  # 0.145 and 99.855


def test_no_rejected_trips_is_an_empty_table(spark, tmp_path):
    sources = TripSources(yellow(spark, {}), green(spark, {}).limit(0), fhv(spark, {}).limit(0), zones(spark))
    assert store_rejected_trips(sources, str(tmp_path / "rejected")).count() == 0


def test_hourly_volume_joins_nothing(spark, data_dir):
    plan = A.hourly_volume(clean_without_zones(TripSources.from_folder(spark, str(data_dir / "sf0.001"))))
    assert "Join" not in plan._jdf.queryExecution().executedPlan().toString()


def test_refunds_cancel_at_most_one_trip_each(spark):
    refund = {"fare_amount": -10.0, "total_amount": -13.5}
    u = unify_trips(
        yellow(spark, {}, {}, {}, refund, refund, {**refund, "PULocationID": None}, {**refund, "fare_amount": -7.0}, {"VendorID": None}, {**refund, "VendorID": None}),
        green(spark, {}),
        fhv(spark, {}),
    )
    found = R.match_refunds(u).select("vendor_id", "pu_location_id", "refunded_fare", "refunds", "charges", "cancelled_trips")
    assert sorted(rows(found), key=str) == [(2, 4, 10.0, 2, 3, 2), (2, 4, 7.0, 1, 0, 0), (2, None, 10.0, 1, 0, 0), (None, 4, 10.0, 1, 1, 1)]


def test_revenue_adds_up_or_is_reported(spark):
    balanced = {"total_amount": 16.75}  # 10 + 0.5 + 0.5 + 2 + 0.5 + 2.5 + 0.75
    sources = TripSources(yellow(spark, balanced, {**balanced, "extra": None}, {}), green(spark, {}), fhv(spark, {}), zones(spark))
    got = {r.trip_type: r for r in R.monthly_revenue(clean_without_zones(sources)).collect()}
    assert set(got) == {"yellow", "green"}
    y = got["yellow"]
    assert (y.pickup_month, y.trips, y.fare_amount, y.extra, y.ehail_fee, y.total_amount, y.unbalanced_trips) == (3, 3, 30.0, 1.0, None, 47.0, 2)
    assert (got["green"].trips, got["green"].airport_fee, got["green"].unbalanced_trips) == (1, None, 0)


def test_holidays_against_the_days_around_them(spark):
    counts = {"2025-07-03": 150, "2025-07-04": 200, "2025-07-05": 180, "2025-12-31": 9, "2025-01-02": 5}
    days = [(day,) for day, n in counts.items() for _ in range(n)]
    trips = spark.createDataFrame(days, "day string").selectExpr("cast(day as date) AS pickup_date", "cast(day as timestamp_ntz) AS pickup_datetime")
    got = {str(r.holiday): tuple(r)[1:] for r in A.holiday_effect(trips).collect()}
    assert len(got) == 11
    assert got["2025-07-04"] == (150, 200, 180, 33.3, -10.0)
    assert got["2025-01-01"] == (0, 0, 5, None, None)
    assert got["2025-12-25"] == (0, 0, 0, None, None)


def test_bases_that_leave_out_zones(spark):
    located = {"PUlocationID": 1, "DOlocationID": 999}
    u = unify_trips(
        yellow(spark, {"PULocationID": None}),
        green(spark, {}),
        fhv(spark, {"dispatching_base_num": " b1\t"}, {"dispatching_base_num": "B1", **located}, {"dispatching_base_num": "B1", "PUlocationID": 1}, {"dispatching_base_num": None}, {"dispatching_base_num": " "}, {"dispatching_base_num": "B2", **located}),
    )
    assert rows(Q.fhv_location_gaps(u)) == [(None, 2, 2, 2, 2, 100.0, 50.0), ("B1", 3, 1, 2, 2, 66.67, 50.0), ("B2", 1, 0, 0, 0, 0.0, 0.0)]
