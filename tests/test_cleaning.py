"""Boundary cases of the cleaning rules, the audit counters and the derived columns."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import fhv, green, yellow, zones
from farebox.operators import analyses as A
from farebox.operators import cleaning as C
from farebox.operators import quality as Q
from farebox.operators.conform import unify_trips
from farebox.operators.enrich import enrich
from farebox.schemas import ANALYTICAL_NAMES, UNIFIED_NAMES

T = dt.datetime


def build(spark, y=None, g=None, f=None):
    y = y if y is not None else yellow(spark, {})
    g = g if g is not None else green(spark, {}).limit(0)
    f = f if f is not None else fhv(spark, {}).limit(0)
    u = unify_trips(y, g, f)
    return u, enrich(C.clean_trips(u), zones(spark))


CASES = [
    # (change to the base yellow row, kept, audit counter that counts it)
    ({}, True, None),
    ({"tpep_pickup_datetime": None, "tpep_dropoff_datetime": None}, False, "null_pickup_ts"),
    ({"tpep_pickup_datetime": T(2024, 12, 31, 23, 59, 59)}, False, "pickup_outside_2025"),
    ({"tpep_pickup_datetime": T(2025, 1, 1, 0, 0, 0)}, True, None),
    ({"tpep_pickup_datetime": T(2025, 12, 31, 23, 59, 59)}, True, None),
    ({"tpep_pickup_datetime": T(2026, 1, 1, 0, 0, 0)}, False, "pickup_outside_2025"),
    ({"duration": -1}, False, "dropoff_before_pickup"),
    ({"duration": 0}, False, None),
    ({"duration": 86_400}, True, None),
    ({"duration": 86_430}, False, None),
    ({"duration": 86_460}, False, "duration_over_24h"),
    ({"duration": None}, True, None),
    ({"PULocationID": None}, False, "null_location"),
    ({"DOLocationID": None}, False, "null_location"),
    ({"PULocationID": 999}, True, None),
    ({"trip_distance": 0.0}, False, "distance_zero_or_neg"),
    ({"trip_distance": None}, False, None),
    ({"trip_distance": float("nan")}, False, None),
    ({"fare_amount": None}, False, None),
    ({"total_amount": None}, False, None),
    ({"fare_amount": -5.0}, False, "fare_negative"),
    ({"fare_amount": 0.0}, True, None),
    ({"total_amount": 0.0}, False, "total_zero_or_neg"),
    ({"passenger_count": 0}, True, "passenger_zero"),
    ({"payment_type": 2, "tip_amount": 0.0}, True, None),
    ({"trip_distance": 100.01}, True, "distance_over_100mi"),
]

BAD_ROW_COUNTERS = ["null_location", "null_pickup_ts", "pickup_outside_2025", "dropoff_before_pickup", "duration_over_24h"]
METER_COUNTERS = ["distance_zero_or_neg", "distance_over_100mi", "fare_negative", "total_zero_or_neg", "passenger_zero"]


@pytest.mark.parametrize("change,kept,counter", CASES, ids=[str(c[0]) for c in CASES])
def test_boundary_row(spark, change, kept, counter):
    u, t = build(spark, y=yellow(spark, change))
    assert t.count() == (1 if kept else 0)
    bad = Q.audit_bad_rows(u).first().asDict()
    meters = Q.audit_meters(u).first().asDict()
    counts = {**{k: bad[k] for k in BAD_ROW_COUNTERS}, **{k: meters[k] for k in METER_COUNTERS}}
    expected = {k: (1 if k == counter else 0) for k in counts}
    assert counts == expected
    rejected = C.rejected_trips(u).count()
    assert rejected == (0 if kept else 1)


def test_base_row_derived_columns(spark):
    _, t = build(spark)
    row = t.first().asDict()
    assert t.columns == ANALYTICAL_NAMES
    assert row["trip_duration_min"] == 10.0
    assert row["tip_rate"] == pytest.approx(0.2)
    assert (row["pickup_dayofweek"], row["pickup_dayname"], row["day_type"]) == (2, "Monday", "weekday")
    assert (row["pickup_borough"], row["pickup_zone"], row["dropoff_zone"]) == ("Central", "Market Square", "Harbor Point")
    assert row["pickup_date"] == dt.date(2025, 3, 3)
    assert (row["pickup_year"], row["pickup_month"], row["pickup_hour"]) == (2025, 3, 8)


def test_spring_forward_night_keeps_wall_clock(spark):
    # 02:30 to 03:30 on the night clocks jump in many zones: still one hour.
    pickup = T(2025, 3, 9, 2, 30)
    _, t = build(spark, y=yellow(spark, {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": T(2025, 3, 9, 3, 30)}))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = t.first().asDict()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["trip_duration_min"] == 60.0
    assert (row["pickup_hour"], row["pickup_dayofweek"], row["day_type"]) == (2, 1, "weekend")


def test_duplicates_stay_and_counts_add_up(spark):
    u, t = build(spark, y=yellow(spark, {}, {}, {"PULocationID": 999}))
    assert t.count() == 3
    assert A.volume_by_type(t).first()["trips"] == 3
    assert [r["trips"] for r in A.top_pickup_zones(t).collect()] == [2]


def test_fhv_without_locations_is_kept_but_not_located(spark):
    f = fhv(spark, {}, {"dropOff_datetime": None})
    u, t = build(spark, y=yellow(spark, {}), f=f)
    assert t.where("trip_type = 'fhv'").count() == 2
    assert Q.audit_fhv(u).first().asDict() == {"fhv_rows": 2, "fhv_null_dropoff": 1, "fhv_null_dolocation": 2}
    assert A.volume_by_type(t).where("trip_type = 'fhv'").first()["trips"] == 2
    assert A.borough_mix(t).first()["fhv"] == 0
    nulls = Q.report_nulls_by_type(t).where("trip_type = 'fhv'").first()
    assert (nulls["null_distance"], nulls["null_fare"]) == (2, 2)


def test_green_tag_replaces_feed_trip_type(spark):
    u, t = build(spark, y=yellow(spark, {}).limit(0), g=green(spark, {"trip_type": 2}))
    row = t.first()
    assert row["trip_type"] == "green" and row["ehail_fee"] is None
    assert u.columns == UNIFIED_NAMES


def test_fare_zero_in_tips_not_in_share(spark):
    _, t = build(spark, y=yellow(spark, {}, {"fare_amount": 0.0, "tip_amount": 1.0}))
    row = A.tip_behavior(t).first().asDict()
    assert row["card_trips"] == 2 and row["trips_with_tip"] == 2
    assert row["avg_tip_pct_of_fare"] == 20.0
    assert row["avg_tip"] == 1.5


def test_distance_bins_and_capped_mean(spark):
    _, t = build(spark, y=yellow(spark, {"trip_distance": 30.0}, {"trip_distance": 30.01}, {"trip_distance": 100.0}, {"trip_distance": 100.01}))
    bins = {r["distance_mi_bin"]: r["trips"] for r in A.fare_by_distance(t).collect()}
    assert bins == {30: 1}
    prof = A.trip_profile_exact(t).first()
    assert prof["mean_distance_mi_capped"] == round((30.0 + 30.01 + 100.0) / 3, 2)


def test_daily_swings_against_previous_date_with_trips(spark):
    rows = [{"tpep_pickup_datetime": T(2025, 1, 1, 9)}] * 100 + [{"tpep_pickup_datetime": T(2025, 1, 2, 9)}] * 150 + [
        {"tpep_pickup_datetime": T(2025, 1, 4, 9)}
    ] * 75
    _, t = build(spark, y=yellow(spark, *rows))
    got = {r["pickup_date"].day: (r["prev_day_trips"], r["pct_change"]) for r in A.daily_swings(t).collect()}
    assert got == {1: (None, None), 2: (100, 50.0), 4: (150, -50.0)}
    first = A.daily_swings(t).collect()[-1]
    assert first["pickup_date"] == dt.date(2025, 1, 1)
    drill = A.swing_day_drilldown(t).collect()
    assert [(r["pickup_hour"], r["trip_type"], r["trips"]) for r in drill] == [(9, "yellow", 150)]
    assert A.day_drilldown(t).collect() == drill
    assert A.day_drilldown(t, "2025-01-04").collect()[0]["trips"] == 75


def test_zone_imbalance_sides(spark):
    rows = [{"PULocationID": 3, "DOLocationID": 5}] * 2 + [{"PULocationID": 3, "DOLocationID": 6}]
    _, t = build(spark, y=yellow(spark, *rows))
    got = [(r["Zone"], r["pickups"], r["dropoffs"], r["dropoff_to_pickup_ratio"]) for r in A.zone_imbalance(t, zones(spark)).collect()]
    # Ids 5 and 6 share a name but stay apart; zone 3 has only pickups; others are idle.
    assert got == [("Elm Park", 3, 0, 0.0), ("Twin Mills", 0, 2, None), ("Twin Mills", 0, 1, None)]
    routes = A.top_routes(t).collect()
    assert [(r["pickup_zone"], r["dropoff_zone"], r["trips"]) for r in routes] == [("Elm Park", "Twin Mills", 3)]


def test_top_zones_skip_null_zone_even_when_largest(spark):
    rows = [{"PULocationID": 999}] * 5 + [{"PULocationID": 3}] * 2 + [{"PULocationID": 4}] * 2 + [{"PULocationID": 2}]
    _, t = build(spark, y=yellow(spark, *rows))
    got = [(r["pickup_zone"], r["trips"]) for r in A.top_pickup_zones(t, n=2).collect()]
    assert got == [("Elm Park", 2), ("Market Square", 2)]


def test_empty_input_reports(spark):
    u, t = build(spark, y=yellow(spark, {}).limit(0))
    assert Q.audit_fhv(u).collect()[0].asDict() == {"fhv_rows": 0, "fhv_null_dropoff": 0, "fhv_null_dolocation": 0}
    cov = Q.report_date_coverage(t).collect()
    assert len(cov) == 1 and cov[0]["distinct_months"] == 0 and cov[0]["min_pickup_date"] is None
    assert Q.report_nulls(t).collect()[0]["rows_total"] == 0
    assert A.volume_by_type(t).count() == 0 and A.daily_swings(t).count() == 0


def test_cleaning_is_idempotent(spark):
    _, t = build(spark, y=yellow(spark, {}, {"duration": 86_400}, {"PULocationID": 999}))
    again = C.clean_trips(t.select(*UNIFIED_NAMES))
    assert again.count() == t.count()


def test_rejected_reasons_follow_rule_order(spark):
    rows = [
        {"tpep_pickup_datetime": T(2024, 6, 1), "PULocationID": None},
        {"PULocationID": None, "duration": 0},
        {"duration": 0, "trip_distance": 0.0},
        {"trip_distance": 0.0},
    ]
    u, _ = build(spark, y=yellow(spark, *rows))
    reasons = sorted(r["reject_reason"] for r in C.rejected_trips(u).collect())
    assert reasons == sorted(["pickup_year", "location", "duration", "meter"])


def test_retention_report_counts_kept_rows(spark):
    u, t = build(spark, y=yellow(spark, {}, {}, {"duration": 0}, {"fare_amount": -1.0}))
    row = Q.retention_report(u).first().asDict()
    assert (row["raw_rows"], row["final_rows"], row["dropped_rows"], row["dropped_pct"], row["raw_pct"]) == (4, 2, 2, 50.0, 100.0)
    assert row["final_rows"] == t.count()


def test_weekday_weekend_average(spark):
    rows = [{"tpep_pickup_datetime": T(2025, 3, 3, 9)}] * 3 + [{"tpep_pickup_datetime": T(2025, 3, 4, 9)}] * 2 + [
        {"tpep_pickup_datetime": T(2025, 3, 8, 9)}
    ]
    _, t = build(spark, y=yellow(spark, *rows))
    got = {r["day_type"]: (r["trips"], r["num_days"], r["avg_trips_per_day"]) for r in A.weekday_vs_weekend(t).collect()}
    assert got == {"weekday": (5, 2, 3.0), "weekend": (1, 1, 1.0)}


def test_day_of_week_names(spark):
    rows = [{"tpep_pickup_datetime": T(2025, 3, d, 9)} for d in range(2, 9)]
    _, t = build(spark, y=yellow(spark, *rows))
    got = [(r["pickup_dayofweek"], r["dayname"]) for r in A.day_of_week_volume(t).collect()]
    assert got == list(enumerate(["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"], start=1))


def test_top_routes_per_type_keeps_small_type(spark):
    y = yellow(spark, *([{"PULocationID": 3, "DOLocationID": 5}] * 5 + [{"PULocationID": 4, "DOLocationID": 2}] * 3))
    g = green(spark, {"PULocationID": 2, "DOLocationID": 3})
    _, t = build(spark, y=y, g=g)
    from farebox.operators.scoping import top_routes_per_type

    got = [(r["trip_type"], r["pickup_zone"], r["trip_count"], r["rn"]) for r in top_routes_per_type(t, n=1).collect()]
    assert got == [("green", "Harbor Point", 1, 1), ("yellow", "Elm Park", 5, 1)]


def test_audits_respect_a_half_open_pickup_range(spark):
    rows = [
        {"tpep_pickup_datetime": T(2025, 2, 28, 23, 59, 59)},
        {"tpep_pickup_datetime": T(2025, 3, 1), "PULocationID": None},
        {"tpep_pickup_datetime": T(2025, 3, 31, 23, 59, 59), "trip_distance": 0.0},
        {"tpep_pickup_datetime": T(2025, 4, 1)},
        {"tpep_pickup_datetime": None, "tpep_dropoff_datetime": None},
    ]
    u, _ = build(spark, y=yellow(spark, *rows), f=fhv(spark, {"pickup_datetime": T(2025, 3, 15)}))
    march = ("2025-03-01 00:00:00", "2025-04-01 00:00:00")
    bad = Q.audit_bad_rows(u, pickup_range=march).collect()
    assert {r["trip_type"]: (r["rows_total"], r["null_location"]) for r in bad} == {"fhv": (1, 1), "yellow": (2, 1)}
    meters = Q.audit_meters(u, pickup_range=march).first()
    assert (meters["rows_total"], meters["distance_zero_or_neg"]) == (2, 1)
    assert Q.audit_fhv(u, pickup_range=march).first()["fhv_rows"] == 1


@pytest.mark.parametrize("zone", ["America/New_York", "Pacific/Kiritimati"])
def test_year_bounds_hold_in_any_session_zone(spark, zone):
    rows = [
        {"tpep_pickup_datetime": T(2024, 12, 31, 23, 59, 59)},
        {"tpep_pickup_datetime": T(2025, 1, 1, 0, 0, 0)},
        {"tpep_pickup_datetime": T(2025, 12, 31, 23, 59, 59)},
        {"tpep_pickup_datetime": T(2026, 1, 1, 0, 0, 0)},
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        u, t = build(spark, y=yellow(spark, *rows))
        kept = sorted(r["pickup_datetime"] for r in t.collect())
        outside = Q.audit_bad_rows(u).first()["pickup_outside_2025"]
        in_range = Q.audit_meters(u, pickup_range=("2025-01-01 00:00:00", "2026-01-01 00:00:00")).first()["rows_total"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert kept == [T(2025, 1, 1, 0, 0, 0), T(2025, 12, 31, 23, 59, 59)]
    assert outside == 2 and in_range == 2
