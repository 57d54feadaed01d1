"""Profiles of any stretch of dates from a small table of daily counts.

Medians can't be put together from the medians of shorter periods, but counts of values can.  The counts of each
date are stored once, beside the trip table; a profile of a week, a season or the whole year then reads only them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.stats import exact_quantiles
from farebox.schemas import METERED_TYPES

# The profiled columns, and what their medians are called.
MEASURES = {"trip_distance": "typical_miles", "trip_duration_min": "typical_min", "fare_amount": "typical_fare"}
MONTH = "yyyy-MM"
DAILY_SCHEMA = "pickup_date date, trip_type string, measure string, value double, trips bigint, pickup_month string"


def daily_counts(t: DataFrame) -> DataFrame:
    """How many metered trips of each date and type have each distance, duration and fare.

    Every trip counts once for each measure, with ``value`` NULL where it has none.
    """
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in MEASURES]
    each = t.where(F.col("trip_type").isin(*METERED_TYPES)).select("pickup_date", "trip_type", F.inline(F.array(*values)))
    return each.groupBy("pickup_date", "trip_type", "measure", "value").agg(F.count(F.lit(1)).alias("trips"))


def store_daily_counts(t: DataFrame, path: str) -> DataFrame:
    """Store the daily counts of ``t`` at ``path``, replacing the months that ``t`` has trips of; return all that is stored.

    So the same call creates the table from a year of trips and corrects it from the trips of a month delivered again.
    """
    counts = daily_counts(t).withColumn("pickup_month", F.date_format("pickup_date", MONTH))
    writer = counts.repartition("pickup_month", "trip_type", "measure").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("pickup_month").parquet(path)
    return read_daily_counts(t.sparkSession, path)


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily counts."""
    return spark.read.schema(DAILY_SCHEMA).parquet(path)


def _profile(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: all trips, and the median of each measure over the trips that have it."""
    merged = counts.groupBy(*keys, "measure", "value").agg(F.sum("trips").alias("trips"))
    totals = merged.where(F.col("measure") == next(iter(MEASURES))).groupBy(*keys).agg(F.sum("trips").alias("trips"))
    medians = exact_quantiles(merged, [*keys, "measure"], "value", "trips", {"typical": 50})
    columns = [F.max(F.when(F.col("measure") == c, F.col("typical"))).alias(name) for c, name in MEASURES.items()]
    return totals.join(medians.groupBy(*keys).agg(*columns), keys, "left")


def profile_dates(counts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per trip type: trips picked up from ``first`` to ``last``, and their median distance, duration and fare."""
    in_months = F.col("pickup_month").between(f"{first:%Y-%m}", f"{last:%Y-%m}")  # folders of other months aren't read
    return _profile(counts.where(in_months & F.col("pickup_date").between(F.lit(first), F.lit(last))), ["trip_type"])


def _periods(day: Column) -> Column:
    """The names of a date's year, quarter and month, such as 2025, 2025-Q1 and 2025-03."""
    year = F.year(day).cast("string")
    return F.array(year, F.concat(year, F.lit("-Q"), F.quarter(day).cast("string")), F.date_format(day, MONTH))


def profile_periods(counts: DataFrame) -> DataFrame:
    """:func:`profile_dates` for every year, quarter and month with trips, all from one reading of the counts."""
    return _profile(counts.withColumn("period", F.explode(_periods(F.col("pickup_date")))), ["period", "trip_type"])
