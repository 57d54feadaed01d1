"""The four cleaning rules of the analytical build, and the rows they reject.

Each rule is a null-safe boolean ``Column`` (never NULL), so the same rule can
filter (``keep_*``), label rejected rows, or be counted inside one aggregate
(the retention report keeps and drops in a single scan).  The rules are
independent of each other; their order does not change which rows survive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import elapsed_seconds, wall_clock

DAY_SECONDS = 86_400


def year_bounds(year: int) -> tuple[Column, Column]:
    """Half-open wall-clock bounds [year-01-01, (year+1)-01-01) as timestamp_ntz literals."""
    return wall_clock(dt.date(year, 1, 1)), wall_clock(dt.date(year + 1, 1, 1))


def in_year(year: int = 2025) -> Column:
    """Pickup present and inside the calendar year."""
    lo, hi = year_bounds(year)
    p = F.col("pickup_datetime")
    return p.isNotNull() & (p >= lo) & (p < hi)


def has_locations() -> Column:
    """For-hire trips always; other trips need both location ids."""
    return (F.col("trip_type") == "fhv") | (
        F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull()
    )


def valid_duration(max_seconds: int = DAY_SECONDS) -> Column:
    """No dropoff time, or 0 < elapsed whole seconds <= ``max_seconds``."""
    secs = elapsed_seconds("pickup_datetime", "dropoff_datetime")
    rule = F.col("dropoff_datetime").isNull() | ((secs > 0) & (secs <= max_seconds))
    return F.coalesce(rule, F.lit(False))


def valid_meter() -> Column:
    """For-hire trips always; metered trips need distance > 0, fare >= 0, total > 0.

    A NULL (or NaN, which conforming turns into NULL) in any of the three fails.
    """
    metered_ok = (
        (F.col("trip_distance") > 0) & (F.col("fare_amount") >= 0) & (F.col("total_amount") > 0)
    )
    return (F.col("trip_type") == "fhv") | F.coalesce(metered_ok, F.lit(False))


def is_clean(year: int = 2025, max_seconds: int = DAY_SECONDS) -> Column:
    """All four rules at once."""
    return in_year(year) & has_locations() & valid_duration(max_seconds) & valid_meter()


def keep_in_year(u: DataFrame, year: int = 2025) -> DataFrame:
    """Keep trips whose pickup lies in [year-01-01, (year+1)-01-01)."""
    return u.where(in_year(year))


def keep_valid_locations(u: DataFrame) -> DataFrame:
    """Keep for-hire trips, and other trips with both location ids."""
    return u.where(has_locations())


def keep_valid_duration(u: DataFrame, max_seconds: int = DAY_SECONDS) -> DataFrame:
    """Keep trips with no dropoff time or a positive duration of at most ``max_seconds``."""
    return u.where(valid_duration(max_seconds))


def keep_valid_meter(u: DataFrame) -> DataFrame:
    """Keep for-hire trips, and metered trips with a plausible meter reading."""
    return u.where(valid_meter())


def clean_trips(u: DataFrame, year: int = 2025, max_seconds: int = DAY_SECONDS) -> DataFrame:
    """Apply all four rules; columns unchanged, duplicates kept."""
    return u.where(is_clean(year, max_seconds))


def reject_reason(year: int = 2025, max_seconds: int = DAY_SECONDS) -> Column:
    """The first rule a row fails, in build order; NULL for a clean row."""
    return (
        F.when(~in_year(year), F.lit("pickup_year"))
        .when(~has_locations(), F.lit("location"))
        .when(~valid_duration(max_seconds), F.lit("duration"))
        .when(~valid_meter(), F.lit("meter"))
    )


def rejected_trips(u: DataFrame, year: int = 2025, max_seconds: int = DAY_SECONDS) -> DataFrame:
    """Every row the build drops, with ``reject_reason`` appended."""
    return u.where(~is_clean(year, max_seconds)).withColumn(
        "reject_reason", reject_reason(year, max_seconds)
    )
