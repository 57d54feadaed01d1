"""Demand and traffic reports against plain walks over the same trips, and examples worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import bag_diff
from farebox.operators import demand as D
from farebox.operators import summaries
from farebox.plans import jobs
from farebox.plans.build import build_analytics, unified
from farebox.schemas import UNIFIED_NAMES
from farebox.sources.feeds import TripSources

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(spark, data_dir, request):
    """Sources, raw trips and clean trips of a folder, the latter two also as plain rows."""
    sources = TripSources.from_folder(spark, str(data_dir / request.param))
    raw = unified(sources).cache()
    clean = build_analytics(raw, sources.zones).cache()
    return sources, raw, clean, raw.collect(), clean.collect()


def metered(rows) -> list:
    return [r for r in rows if r.trip_type != "fhv"]


def lowest(values: list, percent: int):
    """The smallest value that at least ``percent`` of ``values`` don't exceed."""
    values = sorted(values)
    return next(v for i, v in enumerate(values, 1) if i * 100 >= percent * len(values))


def halves_up(numerator: int, denominator: int) -> float:
    return (200 * numerator + denominator) // (2 * denominator) / 100


def test_zone_surges(world):
    sources, _, clean, _, rows = world
    hours = Counter((r.pu_location_id, r.pickup_date, r.pickup_hour) for r in rows if r.pu_location_id is not None)
    names = {r.pu_location_id: r.pickup_zone for r in rows}
    same = Counter()
    for (zone, day, hour), n in hours.items():
        same[zone, day.weekday(), hour] += n
    best = {}
    for (zone, day, hour), n in sorted(hours.items()):
        total, days = same[zone, day.weekday(), hour], 53 if day.weekday() == 2 else 52
        row = (zone, names[zone], day, hour, n, halves_up(total, days), halves_up(n * days - total, days))
        if zone not in best or row[-1] > best[zone][-1]:
            best[zone] = row
    assert not bag_diff(D.zone_surges(clean, sources.zones).collect(), best.values())


def test_incomplete_deliveries(world):
    _, raw, _, rows, _ = world
    counts = Counter((r.trip_type, r.pickup_datetime.date()) for r in rows if r.pickup_datetime and r.pickup_datetime.year == 2025)
    days = [dt.date(2025, 1, 1) + i * DAY for i in range(365)]
    shares = {}
    for kind, day in itertools.product(("yellow", "green", "fhv"), days):
        usual = statistics.median(counts[kind, d] for d in days if d.weekday() == day.weekday())
        shares[kind, day] = (counts[kind, day], float(usual), 100 * counts[kind, day] / usual if usual else None)
    want = []
    for (kind, day), row in shares.items():
        fine = [k for k in ("yellow", "green", "fhv") if (shares[k, day][2] or 0) >= 50]
        want.append((kind, day, *row, row[2] is not None and row[2] < 50 and bool(fine)))
    assert not bag_diff(D.incomplete_deliveries(raw).collect(), want)


def test_base_silences(world):
    _, raw, _, rows, _ = world
    trips = defaultdict(Counter)
    for r in rows:
        if r.trip_type == "fhv" and r.pickup_datetime and r.pickup_datetime.year == 2025:
            trips[(r.dispatching_base_num or "").strip().upper() or None][r.pickup_datetime.date()] += 1
    want = []
    for base, days in trips.items():
        edges = [dt.date(2024, 12, 31), *sorted(days), dt.date(2026, 1, 1)]
        length, start = max(((b - a).days - 1, -a.toordinal()) for a, b in itertools.pairwise(edges))
        n = days.total()
        want.append((base, n, len(days), length, dt.date.fromordinal(1 - start) if length else None, length * n / len(days)))
    assert not bag_diff(D.base_silences(raw).collect(), want)


def test_active_bases(world):
    _, raw, _, rows, _ = world
    days, trips = defaultdict(set), Counter()
    for r in rows:
        if r.trip_type == "fhv" and r.pickup_datetime and r.pickup_datetime.year == 2025:
            trips[r.pickup_datetime.date()] += 1
            days[r.pickup_datetime.date()] |= {(r.dispatching_base_num or "").strip().upper()} - {""}
    want, seen = [], set()
    for day in (dt.date(2025, 1, 1) + i * DAY for i in range(365)):
        recent = set().union(*(days[day - i * DAY] for i in range(28)))
        want.append((day, trips[day], len(days[day]), len(recent), len(days[day] - seen)))
        seen |= days[day]
    assert not bag_diff(D.active_bases(raw).collect(), want)


def profile(rows) -> tuple:
    """Trips and the medians of distance, duration and fare."""
    known = [[r[c] for r in rows if r[c] is not None] for c in ("trip_distance", "trip_duration_min", "fare_amount")]
    return (len(rows), *[lowest(values, 50) if values else None for values in known])


def test_profiles_from_daily_counts(spark, world, tmp_path):
    _, _, clean, _, rows = world
    counts = summaries.store_daily_counts(clean, str(tmp_path / "counts"))
    periods, fortnight = defaultdict(list), defaultdict(list)
    first, last = dt.date(2025, 2, 20), dt.date(2025, 3, 5)
    for r in metered(rows):
        for period in ("2025", f"2025-Q{(r.pickup_date.month + 2) // 3}", f"{r.pickup_date:%Y-%m}"):
            periods[period, r.trip_type].append(r)
        if first <= r.pickup_date <= last:
            fortnight[r.trip_type].append(r)
    assert not bag_diff(summaries.profile_periods(counts).collect(), [(*k, *profile(v)) for k, v in periods.items()])
    assert not bag_diff(summaries.profile_dates(counts, first, last).collect(), [(k, *profile(v)) for k, v in fortnight.items()])

    plan = summaries.profile_dates(counts, first, last)._jdf.queryExecution().executedPlan().toString()
    assert "pickup_month" in plan.split("PartitionFilters: [")[1].split("]")[0]  # other months aren't read

    # March is delivered again with half as many trips; other months stay.
    fewer = clean.where("pickup_month = 3 AND day(pickup_date) % 2 = 0")
    counts = summaries.store_daily_counts(fewer, str(tmp_path / "counts"))
    left = Counter(r.trip_type for r in metered(rows) if r.pickup_date.month != 3 or r.pickup_date.day % 2 == 0)
    got = summaries.profile_dates(counts, dt.date(2025, 1, 1), dt.date(2025, 12, 31)).collect()
    assert {r.trip_type: r.trips for r in got} == left


def test_forecast_rests_on_earlier_trips_only(world):
    sources, _, clean, _, rows = world
    got = D.forecast_demand(clean, sources.zones).collect()
    assert len(got) == 744 * sources.zones.count()
    actual = Counter((r.pu_location_id, r.pickup_date, r.pickup_hour) for r in metered(rows))
    assert all(r.trips == actual[r.zone_id, r.pickup_date, r.pickup_hour] and 0 <= r.predicted < float("inf") for r in got)
    before = D.forecast_demand(clean.where(F.col("pickup_date") < "2025-12-01"), sources.zones).collect()
    assert not bag_diff([(r[0], r[1], r[2], r[4]) for r in got], [(r[0], r[1], r[2], r[4]) for r in before])


def test_forecast_beats_the_week_before(spark, data_dir):
    got = jobs.forecast_demand(spark, str(data_dir / "sf0.1")).collect()
    trips = {(r.zone_id, r.pickup_date, r.pickup_hour): r.trips for r in got}
    later = [r for r in got if r.pickup_date >= dt.date(2025, 12, 8)]
    error = sum((r.predicted - r.trips) ** 2 for r in later)
    repeated = sum((trips[r.zone_id, r.pickup_date - 7 * DAY, r.pickup_hour] - r.trips) ** 2 for r in later)
    assert error < 0.65 * repeated
    assert sum(r.predicted for r in got) == pytest.approx(sum(trips.values()), rel=0.15)


def at(clock: str, day: int = 3) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-03-{day:02} {clock}:00")


def handmade(spark, *trips: tuple):
    """Yellow trips from zone 1 to zone 2, given as pickup and dropoff time and fare."""
    rows = [("yellow", a, b, 1, 2, float(fare)) for a, b, fare in trips]
    df = spark.createDataFrame(rows, "trip_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pu_location_id long, do_location_id long, fare_amount double")
    return df.select("*", *[F.lit(None).cast("string").alias(n) for n in UNIFIED_NAMES if n not in df.columns])
