"""Data-quality audit of the raw unified trips, and verification of the built table.

Every report is one aggregate over one scan: all counters of a report are
conditional counts inside a single ``agg``, computed as partial aggregates per
task.  Counters overlap - one row can add to several.  The audit does not
predict the cleaning exactly (zero durations, for example, are dropped by the
build but counted by no audit counter); the retention report measures what the
cleaning really keeps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import count_rows, count_where, elapsed_seconds, share_pct, wall_clock
from farebox.functions.text import trim_ws
from farebox.operators.cleaning import DAY_SECONDS, is_clean, year_bounds
from farebox.schemas import METERED_TYPES

PickupRange = tuple[dt.datetime | str, dt.datetime | str]


def _in_range(u: DataFrame, pickup_range: PickupRange | None) -> DataFrame:
    """Restrict to pickups in the half-open range [lo, hi), when one is given."""
    if pickup_range is None:
        return u
    lo, hi = (wall_clock(x) for x in pickup_range)
    p = F.col("pickup_datetime")
    return u.where((p >= lo) & (p < hi))


def _bad_row_counters(year: int) -> list[tuple[str, Column]]:
    lo, hi = year_bounds(year)
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    whole_minutes = (elapsed_seconds(p, d) / F.lit(60)).cast("bigint")
    return [
        ("rows_total", F.count(F.lit(1))),
        ("null_location", count_where(F.col("pu_location_id").isNull() | F.col("do_location_id").isNull())),
        ("null_pickup_ts", count_where(p.isNull())),
        ("pickup_outside_2025", count_where(p.isNotNull() & ((p < lo) | (p >= hi)))),
        ("dropoff_before_pickup", count_where(d < p)),
        ("duration_over_24h", count_where(whole_minutes > DAY_SECONDS // 60)),
    ]


def _meter_counters(max_miles: float) -> list[tuple[str, Column]]:
    dist = F.col("trip_distance")
    return [
        ("distance_zero_or_neg", count_where(dist <= 0)),
        ("distance_over_100mi", count_where(dist > F.lit(float(max_miles)))),
        ("fare_negative", count_where(F.col("fare_amount") < 0)),
        ("total_zero_or_neg", count_where(F.col("total_amount") <= 0)),
        ("passenger_zero", count_where(F.col("passenger_count") == 0)),
    ]


def _fhv_counters() -> list[tuple[str, Column]]:
    return [
        ("fhv_null_dropoff", count_where(F.col("dropoff_datetime").isNull())),
        ("fhv_null_dolocation", count_where(F.col("do_location_id").isNull())),
    ]


def _named(counters: list[tuple[str, Column]]) -> list[Column]:
    return [c.alias(name) for name, c in counters]


def audit_bad_rows(u: DataFrame, year: int = 2025, pickup_range: PickupRange | None = None) -> DataFrame:
    """Per trip type: rows_total, null_location, null_pickup_ts, pickup_outside_2025,
    dropoff_before_pickup, duration_over_24h (whole minutes > 1440)."""
    return _in_range(u, pickup_range).groupBy("trip_type").agg(*_named(_bad_row_counters(year))).orderBy("trip_type")


def audit_meters(u: DataFrame, max_miles: float = 100.0, pickup_range: PickupRange | None = None) -> DataFrame:
    """Per metered type: rows_total and five meter counters; NULLs count nowhere."""
    metered = _in_range(u, pickup_range).where(F.col("trip_type").isin(*METERED_TYPES))
    return metered.groupBy("trip_type").agg(
        F.count(F.lit(1)).alias("rows_total"), *_named(_meter_counters(max_miles))
    ).orderBy("trip_type")


def audit_fhv(u: DataFrame, pickup_range: PickupRange | None = None) -> DataFrame:
    """One row, also on empty input: fhv_rows, fhv_null_dropoff, fhv_null_dolocation."""
    fhv = _in_range(u, pickup_range).where(F.col("trip_type") == "fhv")
    return fhv.agg(F.count(F.lit(1)).alias("fhv_rows"), *_named(_fhv_counters()))


def fhv_location_gaps(u: DataFrame) -> DataFrame:
    """Per dispatching base: for-hire trips, and how many lack a pickup zone, a dropoff zone or either.

    Base numbers are compared without case and padding; rows without one form the
    group with ``base`` NULL.  ``gap_pct`` is the share of the base's trips with a gap,
    ``pct_of_all_gaps`` the base's share of all such trips (NULL if there are none).
    """
    fhv = u.where(F.col("trip_type") == "fhv")
    no_pickup, no_dropoff = F.col("pu_location_id").isNull(), F.col("do_location_id").isNull()
    gaps = fhv.groupBy(F.nullif(F.upper(trim_ws(F.col("dispatching_base_num"))), F.lit("")).alias("base")).agg(
        F.count(F.lit(1)).alias("trips"),
        count_where(no_pickup).alias("null_pickup"),
        count_where(no_dropoff).alias("null_dropoff"),
        count_where(no_pickup | no_dropoff).alias("null_location"),
    )
    all_gaps = F.sum("null_location").over(Window.partitionBy())  # one row per base, not per trip
    return gaps.select(
        "*",
        share_pct("null_location", "trips").alias("gap_pct"),
        share_pct("null_location", all_gaps).alias("pct_of_all_gaps"),
    ).orderBy(F.desc("null_location"), "base")


def data_quality_audit(
    u: DataFrame, year: int = 2025, max_miles: float = 100.0, pickup_range: PickupRange | None = None
) -> DataFrame:
    """The whole pre-cleaning audit in one scan, one row per trip type.

    Meter counters are NULL on the for-hire row; for-hire counters are NULL on
    the metered rows.  With ``pickup_range`` only pickups in [lo, hi) count,
    the exploration mode that audits one month before the whole year.
    """
    u = _in_range(u, pickup_range)
    tt = F.col("trip_type")
    metered = tt.isin(*METERED_TYPES)
    counters = (
        _bad_row_counters(year)
        + [(name, F.when(metered, c)) for name, c in _meter_counters(max_miles)]
        + [(name, F.when(tt == "fhv", c)) for name, c in _fhv_counters()]
    )
    aggregated = u.groupBy("trip_type").agg(*_named(counters))
    return aggregated.orderBy("trip_type")


def retention_report(u: DataFrame, year: int = 2025, max_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per trip type: raw_rows, raw_pct, final_rows, dropped_rows, dropped_pct.

    Kept and raw rows are counted in the same scan with the build's own rule;
    the zone join keeps row counts (ids are unique), so ``final_rows`` equals the
    rows the build stores for that type.
    """
    counts = u.groupBy("trip_type").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_where(is_clean(year, max_seconds)).alias("final_rows"),
    )
    return counts.select(
        "trip_type",
        "raw_rows",
        share_pct("raw_rows", F.sum("raw_rows").over(Window.partitionBy())).alias("raw_pct"),
        "final_rows",
        (F.col("raw_rows") - F.col("final_rows")).alias("dropped_rows"),
        share_pct(F.col("raw_rows") - F.col("final_rows"), "raw_rows").alias("dropped_pct"),
    ).orderBy(F.desc("raw_rows"), "trip_type")


# --- verification of the built table -----------------------------------------

def report_row_counts(t: DataFrame) -> DataFrame:
    """trip_type, num_rows, pct_of_total (2 dp); largest first."""
    counts = t.groupBy("trip_type").agg(count_rows(t).alias("num_rows"))
    return counts.select(
        "trip_type", "num_rows", share_pct("num_rows", F.sum("num_rows").over(Window.partitionBy())).alias("pct_of_total")
    ).orderBy(F.desc("num_rows"), "trip_type")


def report_date_coverage(t: DataFrame) -> DataFrame:
    """One row: min_pickup_date, max_pickup_date, distinct_months (month numbers)."""
    return t.agg(
        F.min("pickup_date").alias("min_pickup_date"),
        F.max("pickup_date").alias("max_pickup_date"),
        F.count_distinct("pickup_month").alias("distinct_months"),
    )


# Columns whose NULLs are counted after a build, by the name of their counter.
NULL_COUNTERS = {
    "null_pickup_borough": "pickup_borough",
    "null_dropoff_borough": "dropoff_borough",
    "null_distance": "trip_distance",
    "null_fare": "fare_amount",
    "null_dropoff_ts": "dropoff_datetime",
    "null_tip_rate": "tip_rate",
}


def report_nulls(t: DataFrame) -> DataFrame:
    """One row: rows_total and NULL counts of six columns."""
    return t.agg(
        count_rows(t).alias("rows_total"),
        *[count_rows(t, F.col(c).isNull()).alias(name) for name, c in NULL_COUNTERS.items()],
    )


def report_nulls_by_type(t: DataFrame) -> DataFrame:
    """trip_type, null_distance, null_fare; by type ascending."""
    return t.groupBy("trip_type").agg(
        count_rows(t, F.col("trip_distance").isNull()).alias("null_distance"),
        count_rows(t, F.col("fare_amount").isNull()).alias("null_fare"),
    ).orderBy("trip_type")
