"""Report suites over the analytical table, and the monthly partition refresh.

A suite returns a dict of result DataFrames; :func:`as_report` folds such a
dict into one long table (analysis, position, row as JSON) that can be stored
or shown as a single result.  Suites are meant to run over the stored table,
whose scans are pruned to the columns and dates each analysis needs.
"""

from __future__ import annotations

import calendar
import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farebox.operators import analyses as A
from farebox.operators import quality as Q
from farebox.operators.cleaning import DAY_SECONDS, clean_trips
from farebox.operators.enrich import enrich
from farebox.functions.columns import sum_up, wall_clock
from farebox.plans.build import unified
from farebox.schemas import ANALYTICAL_COLUMNS, ANALYTICAL_NAMES, struct_of
from farebox.session import work_root
from farebox.sources.feeds import TripSources
from farebox.sources.tables import PARTITION_COLUMN, read_analytics, replace_dates


# What the counting analyses group by: when trips start, and where they lead.
TIMES = ("pickup_date", "pickup_month", "pickup_dayofweek", "day_type", "pickup_hour", "trip_type")
PLACES = ("pu_location_id", "pickup_zone", "pickup_borough", "do_location_id", "dropoff_zone", "dropoff_borough", "trip_type")


def _summed_up(t: DataFrame, *keys: str) -> DataFrame:
    """Trips summed up by ``keys`` in one scan and checkpointed for all analyses that read them.

    The result has at most a row for each combination of keys, however many trips there are.
    """
    work_root(t.sparkSession)
    return sum_up(t, *keys).checkpoint(eager=True)


def analysis_suite(t: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """Every fixed analysis: volume, time patterns, zones and routes, fares and tips, anomalies.

    Two scans serve all analyses that count trips; those of fares and distances read the trips.
    """
    times, places = _summed_up(t, *TIMES), _summed_up(t, *PLACES)
    return {
        "volume_by_type": A.volume_by_type(times),
        "monthly_volume": A.monthly_volume(times),
        "daily_volume": A.daily_volume(times),
        "weekday_vs_weekend": A.weekday_vs_weekend(times),
        "day_of_week_volume": A.day_of_week_volume(times),
        "hourly_volume": A.hourly_volume(times),
        "hourly_volume_by_day_type": A.hourly_volume_by_day_type(times),
        "borough_volume": A.borough_volume(places),
        "top_pickup_zones": A.top_pickup_zones(places),
        "top_dropoff_zones": A.top_dropoff_zones(places),
        "top_borough_pairs": A.top_borough_pairs(places),
        "top_routes": A.top_routes(places),
        "trip_profile": A.trip_profile(t),
        "tip_behavior": A.tip_behavior(t),
        "fare_by_distance": A.fare_by_distance(t),
        "borough_mix": A.borough_mix(places),
        "daily_swings": A.daily_swings(times),
        "swing_day_drilldown": A.swing_day_drilldown(times),
        "zone_imbalance": A.zone_imbalance(places, zones),
    }


def acceptance_suite(t: DataFrame) -> dict[str, DataFrame]:
    """The four acceptance questions, from one scan: trips per borough, busiest pickup zones,
    trips by hour of day, most common routes."""
    counts = _summed_up(t, "pickup_borough", "pickup_zone", "dropoff_zone", "pickup_hour")
    return {
        "borough_volume": A.borough_volume(counts),
        "top_pickup_zones": A.top_pickup_zones(counts),
        "hourly_volume": A.hourly_volume(counts),
        "top_routes": A.top_routes(counts),
    }


def post_build_suite(t: DataFrame) -> dict[str, DataFrame]:
    """Checks after a build, from one scan: counts by type, date coverage, NULL counts overall and by type."""
    # Only whether a checked column has a value matters, so its values become one.
    has_value = [F.when(F.col(c).isNotNull(), F.lit(True)).alias(c) for c in Q.NULL_COUNTERS.values()]
    checked = t.select("trip_type", "pickup_date", "pickup_month", *has_value)
    counts = _summed_up(checked, *checked.columns)
    return {
        "report_row_counts": Q.report_row_counts(counts),
        "report_date_coverage": Q.report_date_coverage(counts),
        "report_nulls": Q.report_nulls(counts),
        "report_nulls_by_type": Q.report_nulls_by_type(counts),
    }


def as_report(results: Mapping[str, DataFrame]) -> DataFrame:
    """One long table: analysis, position (increasing in each result's order), row (JSON)."""
    parts = [
        df.select(
            F.lit(name).alias("analysis"),
            F.monotonically_increasing_id().alias("position"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"),
        )
        for name, df in results.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, 1), dt.date(year, month, last)


def refresh_month_partitions(
    sources: TripSources,
    path: str,
    month: int,
    year: int = 2025,
    max_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Rebuild only month ``month`` of ``year`` in the stored table at ``path``.

    The month's rows are rebuilt from the current raw input - the month's
    pickup bounds are pushed into every feed scan - and written with dynamic
    partition overwrite, which replaces exactly the dates written.  A date of
    the month that is stored but has no clean rows any more is replaced by an
    empty partition through a static ``INSERT OVERWRITE`` of that one date.
    Dates outside the month are never touched.  Running it twice gives the
    same table.  Returns the table as read back.
    """
    spark = sources.zones.sparkSession
    first, last = month_bounds(year, month)
    lo, hi = wall_clock(first), wall_clock(last + dt.timedelta(days=1))
    u = unified(sources).where((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi))
    fresh = enrich(clean_trips(u, year, max_seconds), sources.zones)

    stored = read_analytics(spark, path)
    in_month = F.col(PARTITION_COLUMN).between(F.lit(first), F.lit(last))
    old_dates = [r[0] for r in stored.where(in_month).select(PARTITION_COLUMN).distinct().collect()]  # at most a month's days

    # The write itself notes its dates, one bit for each day of the month.
    written = Observation()
    day_bit = F.expr(f"shiftleft(1L, day({PARTITION_COLUMN}))")
    replace_dates(fresh.observe(written, F.bit_or(day_bit).alias("days")), path)
    days = written.get.get("days") or 0
    stale = [d for d in old_dates if not days >> d.day & 1]
    if stale:
        _empty_dates(spark, path, stale)
    return read_analytics(spark, path)


def _empty_dates(spark, path: str, dates: list[dt.date]) -> None:
    """Replace the stored partitions of ``dates`` with empty ones via static partition overwrite.

    The stored folder is registered for the duration as an external, date-
    partitioned catalog table; dropping that table afterwards leaves the data.
    """
    name = f"farebox_refresh_{uuid.uuid4().hex[:12]}"
    cols = [c for c in ANALYTICAL_NAMES if c != PARTITION_COLUMN]
    ddl = ", ".join(f"`{n}` {t.simpleString()}" for n, t in ANALYTICAL_COLUMNS)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{location}'"
    )
    none = f"{name}_none"
    spark.createDataFrame([], struct_of([c for c in ANALYTICAL_COLUMNS if c[0] != PARTITION_COLUMN])).createOrReplaceTempView(none)
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        select_cols = ", ".join(f"`{c}`" for c in cols)
        for d in dates:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION_COLUMN} = DATE'{d.isoformat()}') "
                f"SELECT {select_cols} FROM {none}"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(none)
