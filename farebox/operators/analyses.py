"""Fixed analyses over the analytical trip table.

Every function takes the analytical DataFrame (stored or built lazily) and
returns a small result DataFrame.  All of them aggregate first - a partial
aggregate per task, then one shuffle of the partial results - so a hot key
(one zone or one trip type holding a large share of rows) never reaches a
single task as raw rows.  Windows and top-k run only on aggregated rows, whose
number is bounded by the grouping keys (dates of a year, hours, zones).

``trips`` always counts rows; repeated rows each count.  Rounding is half away
from zero.  Top-k results break ties by their group keys, ascending.

The analyses that only count also take trips summed up by
:func:`~farebox.functions.columns.sum_up`, so several of them can share one scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import (
    ROWS,
    count_rows,
    count_where,
    round_half_away,
    rounded_ratio,
    share_pct,
    wall_clock,
    weekday_name,
)
from farebox.functions.stats import approx_median, exact_lower_median
from farebox.schemas import METERED_TYPES
from farebox.session import work_root


def _whole() -> Window:
    """A window over all rows; used only on small aggregated results."""
    return Window.partitionBy()


def _count(df: DataFrame, *keys: str, name: str = "trips") -> DataFrame:
    return df.groupBy(*keys).agg(count_rows(df).alias(name))


def _metered(t: DataFrame) -> DataFrame:
    return t.where(F.col("trip_type").isin(*METERED_TYPES))


# --- A. volume by trip type -------------------------------------------------

def volume_by_type(t: DataFrame) -> DataFrame:
    """trip_type, trips, pct (2 dp share of all trips); largest first."""
    counts = _count(t, "trip_type")
    return counts.select(
        "trip_type", "trips", share_pct("trips", F.sum("trips").over(_whole())).alias("pct")
    ).orderBy(F.desc("trips"), "trip_type")


# --- B. time patterns ---------------------------------------------------------

def monthly_volume(t: DataFrame) -> DataFrame:
    """pickup_month, trip_type, trips; ordered by month then type."""
    return _count(t, "pickup_month", "trip_type").orderBy("pickup_month", "trip_type")


def daily_volume(t: DataFrame) -> DataFrame:
    """pickup_date, trips; days without trips are absent."""
    return _count(t, "pickup_date").orderBy("pickup_date")


def weekday_vs_weekend(t: DataFrame) -> DataFrame:
    """day_type, trips, num_days (dates seen), avg_trips_per_day (whole number, double).

    Counted per (day type, date) first, so the distinct-day count needs no
    separate distinct aggregate over the raw rows.
    """
    per_day = _count(t, "day_type", "pickup_date")
    return per_day.groupBy("day_type").agg(
        F.sum("trips").alias("trips"),
        F.count("pickup_date").alias("num_days"),
    ).select(
        "day_type",
        "trips",
        "num_days",
        round_half_away(F.try_divide(F.col("trips").cast("double"), F.col("num_days")), 0).alias(
            "avg_trips_per_day"
        ),
    )


def day_of_week_volume(t: DataFrame) -> DataFrame:
    """pickup_dayofweek (1 Sunday), dayname, trips; Sunday first."""
    counts = _count(t, "pickup_dayofweek")
    return counts.select(
        "pickup_dayofweek", weekday_name("pickup_dayofweek").alias("dayname"), "trips"
    ).orderBy("pickup_dayofweek")


def hourly_volume(t: DataFrame) -> DataFrame:
    """pickup_hour, trips; by hour."""
    return _count(t, "pickup_hour").orderBy("pickup_hour")


def hourly_volume_by_day_type(t: DataFrame) -> DataFrame:
    """pickup_hour, day_type, trips; totals, ordered by hour then day type."""
    return _count(t, "pickup_hour", "day_type").orderBy("pickup_hour", "day_type")


# --- C. geography -------------------------------------------------------------

def borough_volume(t: DataFrame) -> DataFrame:
    """pickup_borough, trips for located pickups; busiest first, no limit."""
    located = t.where(F.col("pickup_borough").isNotNull())
    return _count(located, "pickup_borough").orderBy(F.desc("trips"), "pickup_borough")


def top_pickup_zones(t: DataFrame, n: int = 10) -> DataFrame:
    """pickup_zone, pickup_borough, trips for the n busiest pickup zones (zone not NULL).

    Grouped by name and borough, so ids sharing both merge.
    """
    located = t.where(F.col("pickup_zone").isNotNull())
    return _count(located, "pickup_zone", "pickup_borough").orderBy(
        F.desc("trips"), "pickup_zone", F.col("pickup_borough").asc_nulls_last()
    ).limit(n)


def top_dropoff_zones(t: DataFrame, n: int = 10) -> DataFrame:
    """dropoff_zone, dropoff_borough, trips for the n busiest dropoff zones (zone not NULL)."""
    located = t.where(F.col("dropoff_zone").isNotNull())
    return _count(located, "dropoff_zone", "dropoff_borough").orderBy(
        F.desc("trips"), "dropoff_zone", F.col("dropoff_borough").asc_nulls_last()
    ).limit(n)


def top_borough_pairs(t: DataFrame, n: int = 15) -> DataFrame:
    """pickup_borough, dropoff_borough, trips: the n busiest directed pairs."""
    located = t.where(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
    return _count(located, "pickup_borough", "dropoff_borough").orderBy(
        F.desc("trips"), "pickup_borough", "dropoff_borough"
    ).limit(n)


def top_routes(t: DataFrame, n: int = 10) -> DataFrame:
    """pickup_zone, dropoff_zone, trips: the n most common directed routes by zone name."""
    located = t.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    return _count(located, "pickup_zone", "dropoff_zone").orderBy(
        F.desc("trips"), "pickup_zone", "dropoff_zone"
    ).limit(n)


# --- D. trip behaviour (metered trips) ----------------------------------------

_MEDIANS = (
    ("median_distance_mi", "trip_distance"),
    ("median_duration_min", "trip_duration_min"),
    ("median_fare", "fare_amount"),
)


def trip_profile(t: DataFrame, cap_miles: float = 100.0, exact: bool = False) -> DataFrame:
    """Per metered type: trips, medians and means of distance, duration and fare.

    Means are exact and rounded (distance and money 2 dp, duration 1 dp); the
    capped distance mean excludes trips over ``cap_miles``.  Medians are
    approximate (rank within 1% of the middle) unless ``exact``, in which case
    each is the smallest value with at least half of the group at or below it.
    """
    m = _metered(t)
    d = F.col("trip_distance")
    sketched = [] if exact else [approx_median(c).alias(name) for name, c in _MEDIANS]
    means = m.groupBy("trip_type").agg(
        F.count(F.lit(1)).alias("trips"),
        *sketched,
        round_half_away(F.avg(F.when(d <= F.lit(float(cap_miles)), d)), 2).alias("mean_distance_mi_capped"),
        round_half_away(F.avg(d), 2).alias("mean_distance_mi_raw"),
        round_half_away(F.avg("trip_duration_min"), 1).alias("mean_duration_min_raw"),
        round_half_away(F.avg("fare_amount"), 2).alias("mean_fare"),
        round_half_away(F.avg("total_amount"), 2).alias("mean_total"),
    )
    if exact:
        means = means.join(_exact_medians(m), "trip_type", "left")
    return means.select(
        "trip_type",
        "trips",
        "median_distance_mi",
        "mean_distance_mi_capped",
        "mean_distance_mi_raw",
        "median_duration_min",
        "mean_duration_min_raw",
        "median_fare",
        "mean_fare",
        "mean_total",
    ).orderBy("trip_type")


def _exact_medians(m: DataFrame) -> DataFrame:
    """trip_type and the three exact lower medians, computed in one pass.

    Each trip yields one (metric, value) row per measure, so a single
    distributed median over (trip_type, metric) serves all three.
    """
    stacked = m.select(
        "trip_type",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).alias("value")) for name, c in _MEDIANS])
        ).alias("kv"),
    ).select("trip_type", "kv.metric", "kv.value")
    medians = exact_lower_median(stacked, ["trip_type", "metric"], "value", "median")
    return medians.groupBy("trip_type").pivot("metric", [name for name, _ in _MEDIANS]).agg(F.first("median"))


def trip_profile_exact(t: DataFrame, cap_miles: float = 100.0) -> DataFrame:
    """:func:`trip_profile` with exact lower medians."""
    return trip_profile(t, cap_miles, exact=True)


def tip_behavior(t: DataFrame) -> DataFrame:
    """Metered card trips per type: avg_tip, avg_tip_pct_of_fare, trips_with_tip, card_trips.

    The tip share averages only trips with a defined tip rate (fare not 0), so
    zero-fare card trips count in ``card_trips`` but not in the share.
    """
    card = _metered(t).where(F.col("payment_type") == 1)
    return card.groupBy("trip_type").agg(
        round_half_away(F.avg("tip_amount"), 2).alias("avg_tip"),
        round_half_away(F.lit(100.0) * F.avg("tip_rate"), 2).alias("avg_tip_pct_of_fare"),
        count_where(F.col("tip_amount") > 0).alias("trips_with_tip"),
        F.count(F.lit(1)).alias("card_trips"),
    ).orderBy("trip_type")


def fare_by_distance(t: DataFrame, max_miles: float = 30.0) -> DataFrame:
    """distance_mi_bin (whole miles), trips, avg_fare for metered trips of 0..max_miles."""
    m = _metered(t).where(F.col("trip_distance").between(0, float(max_miles)))
    return m.groupBy(F.floor("trip_distance").cast("bigint").alias("distance_mi_bin")).agg(
        F.count(F.lit(1)).alias("trips"),
        round_half_away(F.avg("fare_amount"), 2).alias("avg_fare"),
    ).orderBy("distance_mi_bin")


def borough_mix(t: DataFrame) -> DataFrame:
    """pickup_borough, yellow, green, fhv, total; busiest borough first.

    One counter per type (0 when a type is absent), all in one aggregate.
    """
    located = t.where(F.col("pickup_borough").isNotNull())
    tt = F.col("trip_type")
    return located.groupBy("pickup_borough").agg(
        count_rows(t, tt == "yellow").alias("yellow"),
        count_rows(t, tt == "green").alias("green"),
        count_rows(t, tt == "fhv").alias("fhv"),
        count_rows(t).alias("total"),
    ).orderBy(F.desc("total"), "pickup_borough")


# --- E. anomalies -------------------------------------------------------------

def _daily_changes(daily: DataFrame) -> DataFrame:
    """Add prev_day_trips (previous date with trips), the unrounded change and pct_change."""
    by_date = Window.orderBy("pickup_date")
    prev = F.lag("trips").over(by_date)
    return daily.select(
        "pickup_date",
        "trips",
        prev.alias("prev_day_trips"),
    ).withColumn(
        "_change",
        F.try_divide((F.col("trips") - F.col("prev_day_trips")).cast("double"), F.col("prev_day_trips")),
    ).withColumn("pct_change", rounded_ratio(F.col("trips") - F.col("prev_day_trips"), "prev_day_trips", 1, times=100))


def daily_swings(t: DataFrame, n: int = 20) -> DataFrame:
    """The n dates whose trip count changed most against the previous date with trips.

    Ranked by the absolute unrounded change; the first date (no previous) ranks last.
    The window runs on one row per date, never on trips.
    """
    changes = _daily_changes(_count(t, "pickup_date"))
    return changes.orderBy(F.abs("_change").desc_nulls_last(), "pickup_date").limit(n).select(
        "pickup_date", "trips", "prev_day_trips", "pct_change"
    )


def zone_imbalance(t: DataFrame, zones: DataFrame, n: int = 25) -> DataFrame:
    """Zone, Borough, pickups, dropoffs, dropoff_to_pickup_ratio for lookup zones.

    Pickups and dropoffs are counted in one scan (each trip yields its two
    location ids), aggregated before joining the lookup.  Idle zones are left
    out; zones without pickups get a NULL ratio and rank last.
    """
    ends = t.select(
        F.explode(
            F.array(
                F.struct(F.col("pu_location_id").alias("loc"), F.lit(True).alias("is_pickup")),
                F.struct(F.col("do_location_id").alias("loc"), F.lit(False).alias("is_pickup")),
            )
        ).alias("e"),
        *[c for c in t.columns if c == ROWS],
    ).select("e.*", *[c for c in t.columns if c == ROWS])
    counts = ends.where(F.col("loc").isNotNull()).groupBy("loc").agg(
        count_rows(ends, F.col("is_pickup")).alias("_pu"),
        count_rows(ends, ~F.col("is_pickup")).alias("_do"),
    )
    joined = zones.select("LocationID", "Zone", "Borough").join(
        counts, F.col("LocationID") == F.col("loc"), "left"
    )
    pickups = F.coalesce(F.col("_pu"), F.lit(0))
    dropoffs = F.coalesce(F.col("_do"), F.lit(0))
    return (
        joined.select(
            "LocationID",
            "Zone",
            "Borough",
            pickups.alias("pickups"),
            dropoffs.alias("dropoffs"),
        )
        .where(F.col("pickups") + F.col("dropoffs") > 0)
        .withColumn(
            "dropoff_to_pickup_ratio",
            rounded_ratio("dropoffs", "pickups", 2),
        )
        .orderBy(F.col("dropoff_to_pickup_ratio").desc_nulls_last(), "LocationID")
        .limit(n)
        .select("Zone", "Borough", "pickups", "dropoffs", "dropoff_to_pickup_ratio")
    )


def day_drilldown(t: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """pickup_hour, trip_type, trips on one date; prunes to that date's partition.

    Without a day, the date :func:`daily_swings` ranks first.
    """
    if day is None:
        return swing_day_drilldown(t)
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    # The same day as a pickup-time range: it reaches the Parquet scans (row
    # groups are skipped by their statistics) as well as the date partitions.
    in_day = (F.col("pickup_datetime") >= wall_clock(day)) & (F.col("pickup_datetime") < wall_clock(day + dt.timedelta(days=1)))
    one_day = t.where((F.col("pickup_date") == F.lit(day)) & in_day)
    return _count(one_day, "pickup_hour", "trip_type").orderBy("pickup_hour", "trip_type")


def swing_day_drilldown(t: DataFrame) -> DataFrame:
    """:func:`day_drilldown` for the date :func:`daily_swings` ranks first.

    One scan: trips are counted per (date, hour, type) and that small aggregate
    (at most dates x 24 x types rows) is checkpointed to the shared checkpoint
    folder; the daily totals, the swing ranking and the drilldown all read it.
    """
    work_root(t.sparkSession)
    hourly = _count(t, "pickup_date", "pickup_hour", "trip_type").checkpoint(eager=True)
    daily = hourly.groupBy("pickup_date").agg(F.sum("trips").alias("trips"))
    top = (
        _daily_changes(daily)
        .orderBy(F.abs("_change").desc_nulls_last(), "pickup_date")
        .limit(1)
        .select("pickup_date")
    )
    return (
        hourly.join(F.broadcast(top), "pickup_date", "inner")
        .select("pickup_hour", "trip_type", "trips")
        .orderBy("pickup_hour", "trip_type")
    )


# The federal holidays of 2025.
HOLIDAYS = tuple(
    dt.date(2025, month, day)
    for month, day in ((1, 1), (1, 20), (2, 17), (5, 26), (6, 19), (7, 4), (9, 1), (10, 13), (11, 11), (11, 27), (12, 25))
)


def holiday_effect(t: DataFrame, holidays: Sequence[dt.date] = HOLIDAYS) -> DataFrame:
    """holiday, day_before_trips, trips, day_after_trips, pct_on_day, pct_after; one row per holiday.

    ``pct_on_day`` is the change from the day before to the holiday, ``pct_after``
    that from the holiday to the day after, both to 1 decimal and NULL when the
    earlier day has no trips.  Only the days around the holidays are read and
    counted; what is joined has one row per day.
    """
    near = {(h, offset): h + dt.timedelta(days=offset) for h in holidays for offset in (-1, 0, 1)}
    pickup = F.col("pickup_datetime")
    # As pickup-time ranges, the days reach the scans of the raw feeds as well.
    ranges = [(pickup >= wall_clock(h - dt.timedelta(days=1))) & (pickup < wall_clock(h + dt.timedelta(days=2))) for h in holidays]
    daily = _count(t.where(F.col("pickup_date").isin(*set(near.values())) & reduce(or_, ranges)), "pickup_date")
    days = t.sparkSession.createDataFrame([(h, offset, day) for (h, offset), day in near.items()], "holiday date, offset int, pickup_date date")

    def trips_at(offset: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("offset") == offset, F.col("trips"))), F.lit(0))

    counts = days.join(daily, "pickup_date", "left").groupBy("holiday").agg(
        trips_at(-1).alias("day_before_trips"), trips_at(0).alias("trips"), trips_at(1).alias("day_after_trips")
    )
    return counts.select(
        "*",
        rounded_ratio(F.col("trips") - F.col("day_before_trips"), "day_before_trips", 1, times=100).alias("pct_on_day"),
        rounded_ratio(F.col("day_after_trips") - F.col("trips"), "trips", 1, times=100).alias("pct_after"),
    ).orderBy("holiday")
