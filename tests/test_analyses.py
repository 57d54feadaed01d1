"""The build and the fixed analyses against plain Python over the same trips."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import bag_diff, same_value
from farebox.operators import analyses as A
from farebox.operators import quality as Q
from farebox.operators import revenue as R
from farebox.operators import scoping as S
from farebox.plans import jobs
from farebox.plans.build import build_analytics, unified
from farebox.schemas import ANALYTICAL_NAMES, UNIFIED_NAMES
from farebox.sources.feeds import TripSources

DAY = dt.timedelta(days=1)


class World:
    def __init__(self, spark, folder):
        self.folder = folder
        self.sources = TripSources.from_folder(spark, folder)
        self.raw = unified(self.sources).cache()
        self.clean = build_analytics(self.raw, self.sources.zones).cache()
        self.raw_rows, self.rows = self.raw.collect(), self.clean.collect()
        self.zones = {z.LocationID: z for z in self.sources.zones.collect()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(spark, data_dir, request):
    return World(spark, str(data_dir / request.param))


def count(rows, *names: str) -> Counter:
    return Counter(tuple(r[n] for n in names) for r in rows if None not in [r[n] for n in names])


def ranked(counts: Counter, n: int | None = None) -> list[tuple]:
    return [(*k, c) for k, c in sorted(counts.items(), key=lambda x: (-x[1], x[0]))][:n]


def rounded(value: float, digits: int) -> float:
    return math.copysign(math.floor(abs(value) * 10**digits + 0.5), value) / 10**digits + 0.0


def ratio(part: int, whole: int, digits: int = 2) -> float:
    """part / whole of whole numbers, rounded half away from zero."""
    steps = (2 * abs(part) * 10**digits + whole) // (2 * whole)
    return math.copysign(steps, part) / 10**digits + 0.0


def mean(values) -> float:
    values = list(values)
    return sum(values) / len(values)


def assert_rows(df, want) -> None:
    """The same rows in the same order."""
    got, want = [tuple(r) for r in df.collect()], list(want)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(map(same_value, a, b)), (a, b)


def kept(r) -> bool:
    if r.pickup_datetime is None or r.pickup_datetime.year != 2025:
        return False
    if r.dropoff_datetime and not 0 < (r.dropoff_datetime - r.pickup_datetime) // dt.timedelta(seconds=1) <= 86_400:
        return False
    needed = [r.pu_location_id, r.do_location_id, r.trip_distance, r.fare_amount, r.total_amount]
    return r.trip_type == "fhv" or None not in needed and r.trip_distance > 0 and r.fare_amount >= 0 and r.total_amount > 0


def test_build_keeps_and_describes_the_right_trips(world):
    want = []
    for r in filter(kept, world.raw_rows):
        start, end = r.pickup_datetime, r.dropoff_datetime
        places = [getattr(world.zones.get(i), name, None) for i in (r.pu_location_id, r.do_location_id) for name in ("Borough", "Zone", "service_zone")]
        times = [start.date(), start.year, start.month, start.isoweekday() % 7 + 1, start.strftime("%A"), start.hour]
        duration = (end - start).total_seconds() / 60 if end else None
        tip = r.tip_amount / r.fare_amount if r.fare_amount and r.tip_amount is not None else None
        want.append((*r, *places, *times, "weekend" if start.isoweekday() > 5 else "weekday", duration, tip))
    assert world.clean.columns == ANALYTICAL_NAMES and not bag_diff(world.rows, want)
    shares = {r.trip_type: tuple(r)[1:] for r in Q.retention_report(world.raw).collect()}
    raw, left = count(world.raw_rows, "trip_type"), count(world.rows, "trip_type")
    for (kind,), n in raw.items():
        gone = n - left[kind,]
        assert shares[kind] == (n, ratio(100 * n, raw.total()), left[kind,], gone, ratio(100 * gone, n))


def test_counts_by_time(world):
    rows, t = world.rows, world.clean
    by_type = [(k, n, ratio(100 * n, len(rows))) for k, n in ranked(count(rows, "trip_type"))]
    assert_rows(A.volume_by_type(t), by_type)
    assert_rows(Q.report_row_counts(t), by_type)
    for report, names in {
        A.monthly_volume: ("pickup_month", "trip_type"),
        A.daily_volume: ("pickup_date",),
        A.day_of_week_volume: ("pickup_dayofweek", "pickup_dayname"),
        A.hourly_volume: ("pickup_hour",),
        A.hourly_volume_by_day_type: ("pickup_hour", "day_type"),
    }.items():
        assert_rows(report(t), [(*k, n) for k, n in sorted(count(rows, *names).items())])
    days = {k: len({r.pickup_date for r in rows if r.day_type == k}) for k in ("weekday", "weekend")}
    want = [(k, n, days[k], rounded(n / days[k], 0)) for (k,), n in count(rows, "day_type").items()]
    assert not bag_diff(A.weekday_vs_weekend(t).collect(), want)
    day = rows[0].pickup_date
    assert_rows(A.day_drilldown(t, day), [(*k, n) for k, n in sorted(count([r for r in rows if r.pickup_date == day], "pickup_hour", "trip_type").items())])


def test_swings_and_holidays(world):
    daily = sorted((d, n) for (d,), n in count(world.rows, "pickup_date").items())
    changes = [(*daily[0], None, None)] + [(d, n, m, ratio(100 * (n - m), m, 1)) for (_, m), (d, n) in zip(daily, daily[1:])]
    changes.sort(key=lambda r: (r[2] is None, -abs(r[1] - r[2]) / r[2] if r[2] else 0, r[0]))
    assert_rows(A.daily_swings(world.clean), changes[:20])
    top = [r for r in world.rows if r.pickup_date == changes[0][0]]
    assert_rows(A.swing_day_drilldown(world.clean), [(*k, n) for k, n in sorted(count(top, "pickup_hour", "trip_type").items())])
    trips, want = dict(daily), []
    for day in A.HOLIDAYS:
        before, on, after = (trips.get(day + i * DAY, 0) for i in (-1, 0, 1))
        want.append((day, before, on, after, ratio(100 * (on - before), before, 1) if before else None, ratio(100 * (after - on), on, 1) if on else None))
    assert_rows(A.holiday_effect(world.clean), want)


def test_places(world):
    rows, t = world.rows, world.clean
    assert_rows(A.borough_volume(t), ranked(count(rows, "pickup_borough")))
    assert_rows(A.top_borough_pairs(t), ranked(count(rows, "pickup_borough", "dropoff_borough"), 15))
    assert_rows(A.top_routes(t), ranked(count(rows, "pickup_zone", "dropoff_zone"), 10))
    assert_rows(jobs.top_pickup_zones(t.sparkSession, world.folder), A.top_pickup_zones(t).collect())
    for report, side in ((A.top_pickup_zones, "pickup"), (A.top_dropoff_zones, "dropoff")):
        counts = Counter((r[f"{side}_zone"], r[f"{side}_borough"] or "~") for r in rows if r[f"{side}_zone"] is not None)
        assert_rows(report(t), [(z, None if b == "~" else b, n) for z, b, n in ranked(counts, 10)])
    types = count(rows, "pickup_borough", "trip_type")
    assert_rows(A.borough_mix(t), [(b, *[types[b, k] for k in ("yellow", "green", "fhv")], n) for b, n in ranked(count(rows, "pickup_borough"))])
    pickups, dropoffs = count(rows, "pu_location_id"), count(rows, "do_location_id")
    ends = [(i, z, pickups[i,], dropoffs[i,], ratio(dropoffs[i,], pickups[i,]) if pickups[i,] else None) for i, z in world.zones.items() if pickups[i,] + dropoffs[i,]]
    ends.sort(key=lambda e: (e[4] is None, -(e[4] or 0), e[0]))
    assert_rows(A.zone_imbalance(t, world.sources.zones), [(z.Zone, z.Borough, *e) for _, z, *e in ends[:25]])


def test_top_lists_within_groups(world):
    cabs = [r for r in world.rows if r.trip_type != "fhv"]
    for report, rows, names, n in (
        (S.top_routes_per_type, cabs, ("trip_type", "pickup_zone", "dropoff_zone"), 10),
        (S.top_pickup_zones_per_borough, world.rows, ("pickup_borough", "pickup_zone"), 5),
    ):
        groups = defaultdict(list)
        for row in ranked(count(rows, *names)):
            groups[row[0]].append(row)
        assert_rows(report(world.clean), [(*row, i) for _, some in sorted(groups.items()) for i, row in enumerate(some[:n], 1)])


def test_fares_and_tips(world):
    fares, profile, tips = defaultdict(list), [], []
    for kind in ("green", "yellow"):
        rows = [r for r in world.rows if r.trip_type == kind]
        values = {n: sorted(r[n] for r in rows if r[n] is not None) for n in ("trip_distance", "trip_duration_min", "fare_amount", "total_amount")}
        middle = {n: v[(len(v) - 1) // 2] for n, v in values.items()}
        miles, minutes = values["trip_distance"], values["trip_duration_min"]
        profile.append((
            kind, len(rows), middle["trip_distance"], rounded(mean(m for m in miles if m <= 100), 2), rounded(mean(miles), 2),
            middle["trip_duration_min"], rounded(mean(minutes), 1), middle["fare_amount"], rounded(mean(values["fare_amount"]), 2), rounded(mean(values["total_amount"]), 2),
        ))
        card = [r for r in rows if r.payment_type == 1]
        rates = [r.tip_rate for r in card if r.tip_rate is not None]
        tips.append((kind, rounded(mean(r.tip_amount for r in card if r.tip_amount is not None), 2), rounded(100 * mean(rates), 2), sum((r.tip_amount or 0) > 0 for r in card), len(card)))
        for r in rows:
            if r.trip_distance <= 30:
                fares[math.floor(r.trip_distance)].append(r.fare_amount)
    close = lambda a, b: a == b or isinstance(a, float) and abs(a - b) < 0.0101 or isinstance(a, float) and abs(a - b) < 0.101 and abs(a) > 1e3
    for report, want in (
        (A.trip_profile_exact(world.clean), profile),
        (A.tip_behavior(world.clean), tips),
        (A.fare_by_distance(world.clean), [(b, len(v), rounded(mean(v), 2)) for b, v in sorted(fares.items())]),
    ):
        got = sorted(map(tuple, report.collect()))
        assert len(got) == len(want) and all(close(a, b) for x, y in zip(got, want) for a, b in zip(x, y)), (got, want)


def test_checks_after_the_build(world):
    rows, t = world.rows, world.clean
    dates = [r.pickup_date for r in rows]
    assert_rows(Q.report_date_coverage(t), [(min(dates), max(dates), len({d.month for d in dates}))])
    names = ("pickup_borough", "dropoff_borough", "trip_distance", "fare_amount", "dropoff_datetime", "tip_rate")
    assert_rows(Q.report_nulls(t), [(len(rows), *[sum(r[n] is None for r in rows) for n in names])])
    types = ("fhv", "green", "yellow")
    assert_rows(Q.report_nulls_by_type(t), [(k, *[sum(r[n] is None for r in rows if r.trip_type == k) for n in ("trip_distance", "fare_amount")]) for k in types])


def test_revenue_and_refunds(world):
    months = defaultdict(list)
    for r in world.rows:
        if r.trip_type != "fhv":
            months[r.pickup_month, r.trip_type].append(r)
    want = []
    for key, rows in sorted(months.items()):
        sums = [[r[n] for r in rows if r[n] is not None] for n in (*R.PARTS, "total_amount")]
        wrong = sum(abs(r.total_amount - sum(r[n] or 0 for n in R.PARTS)) > 0.005 for r in rows)
        want.append((*key, len(rows), *[math.fsum(v) if v else None for v in sums], wrong))
    assert_rows(R.monthly_revenue(world.clean), want)
    cabs = [r for r in world.raw_rows if r.trip_type != "fhv" and r.fare_amount]
    same = [*R.SAME_TRIP]
    refunds = Counter((*[r[n] for n in same], -r.fare_amount) for r in cabs if r.fare_amount < 0)
    charges = Counter((*[r[n] for n in same], r.fare_amount) for r in cabs if r.fare_amount > 0 and kept(r))
    assert not bag_diff(R.match_refunds(world.raw).collect(), [(*k, n, charges[k], min(n, charges[k])) for k, n in refunds.items()])


def test_scopes_and_listing(world):
    rows, t = world.rows, world.clean
    card = [r for r in rows if r.trip_type != "fhv" and r.payment_type == 1]
    assert not bag_diff(S.scope_trips(t, card=True).collect(), card)
    assert not bag_diff(S.scope_trips(t, metered=True, located=("pickup_zone",)).collect(), [r for r in rows if r.trip_type != "fhv" and r.pickup_zone is not None])
    assert S.scope_trips(t).count() == len(rows)
    long = jobs.list_trips(t.sparkSession, world.folder).collect()
    miles = sorted((r.trip_distance for r in rows if r.trip_type != "fhv" and r.trip_distance > 20), reverse=True)
    assert [r.trip_distance for r in long] == miles[:100]


def test_audit_of_made_up_rows(spark):
    """One made-up row for each fault, audited as a whole year and as one month."""
    start = dt.datetime(2025, 3, 31, 23, 59)
    good = dict.fromkeys(UNIFIED_NAMES) | {
        "trip_type": "yellow", "pickup_datetime": start, "dropoff_datetime": start + dt.timedelta(minutes=5), "pu_location_id": 1, "do_location_id": 2,
        "trip_distance": 1.0, "fare_amount": 5.0, "total_amount": 6.0, "passenger_count": 1}
    faults = [
        {}, {"do_location_id": None}, {"pickup_datetime": None}, {"pickup_datetime": dt.datetime(2026, 1, 1), "dropoff_datetime": None},
        {"dropoff_datetime": start - DAY}, {"dropoff_datetime": start + 2 * DAY}, {"trip_distance": 0.0}, {"trip_distance": 101.0},
        {"fare_amount": -1.0}, {"total_amount": 0.0}, {"passenger_count": 0}, {"pickup_datetime": start + dt.timedelta(minutes=1)},
        {"trip_type": "fhv", "dropoff_datetime": None, "do_location_id": None},
    ]
    kinds = {"trip_type": "string", "pickup_datetime": "timestamp_ntz", "dropoff_datetime": "timestamp_ntz", "trip_distance": "double", "fare_amount": "double", "total_amount": "double"}
    u = spark.createDataFrame([tuple((good | f).values()) for f in faults], ", ".join(f"{n} {kinds.get(n, 'long')}" for n in UNIFIED_NAMES))
    year = {r.trip_type: {k: v for k, v in r.asDict().items() if v} for r in Q.data_quality_audit(u).collect()}
    month = {r.trip_type: r.rows_total for r in Q.data_quality_audit(u, pickup_range=jobs.AUDIT_MONTH).collect()}
    assert {k: v for k, v in year["yellow"].items() if k not in ("trip_type", "rows_total")} == {
        "null_location": 1, "null_pickup_ts": 1, "pickup_outside_2025": 1, "dropoff_before_pickup": 1, "duration_over_24h": 1,
        "distance_zero_or_neg": 1, "distance_over_100mi": 1, "fare_negative": 1, "total_zero_or_neg": 1, "passenger_zero": 1}
    assert year["yellow"]["rows_total"] == 12 and year["fhv"]["rows_total"] == 1 and month == {"yellow": 9, "fhv": 1}


def test_names_in_the_catalog(world):
    spark = world.clean.sparkSession
    views = {r.view_name: r.num_rows for r in jobs.register_views(spark, world.folder).collect()}
    assert views["unified_trips"] == len(world.raw_rows) == spark.table("unified_trips").count()
    assert views["taxi_zones"] == len(world.zones)
    tables = {r.table_name: r.num_rows for r in jobs.ensure_database(spark, world.folder).collect()}
    assert spark.catalog.databaseExists(jobs.DATABASE)
    assert sum(n for name, n in tables.items() if name != "taxi_zones") == len(world.raw_rows)
