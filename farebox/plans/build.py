"""The analytical build: raw feeds -> unified trips -> clean -> enrich -> stored table.

``clean_enriched`` is the lazy plan: one scan per feed (columns pruned, the
pickup-year bounds pushed into each Parquet scan), the four cleaning rules,
two broadcast lookups of the zone dimension and the derived columns - no
shuffle at all.  ``build_trip_analytics`` adds the one shuffle of the build,
the rebalance by date before the partitioned write, and returns the table as
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.operators.cleaning import DAY_SECONDS, clean_trips, rejected_trips
from farebox.operators.conform import unify_trips
from farebox.operators.enrich import add_calendar, add_duration, add_tip_rate, enrich
from farebox.sources.feeds import TripSources
from farebox.sources.tables import write_analytics, write_rejected


def unified(sources: TripSources) -> DataFrame:
    """The 25-column bag of all raw trips."""
    return unify_trips(sources.yellow, sources.green, sources.fhv)


def build_analytics(
    u: DataFrame, zones: DataFrame, year: int = 2025, max_seconds: int = DAY_SECONDS, broadcast: bool | None = None
) -> DataFrame:
    """The analytical rows (40 columns) of unified trips: the four rules, then enrichment."""
    return enrich(clean_trips(u, year, max_seconds), zones, broadcast)


def clean_enriched(
    sources: TripSources, year: int = 2025, max_seconds: int = DAY_SECONDS, broadcast: bool | None = None
) -> DataFrame:
    """The analytical rows of the raw sources as a lazy plan (not stored)."""
    return build_analytics(unified(sources), sources.zones, year, max_seconds, broadcast)


def clean_without_zones(sources: TripSources, year: int = 2025, max_seconds: int = DAY_SECONDS) -> DataFrame:
    """The analytical rows without zone names, for questions that don't ask for them.

    A left join that only adds names cannot be dropped by Spark, so it is left out here.
    """
    return add_tip_rate(add_duration(add_calendar(clean_trips(unified(sources), year, max_seconds))))


def build_trip_analytics(
    sources: TripSources,
    path: str,
    year: int = 2025,
    table: str | None = None,
    max_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Replace the analytical table at ``path`` and return it as read back.

    Partitioned by ``pickup_date``; within each date ordered by trip type then
    pickup zone.  Duplicated raw rows stay duplicated.
    """
    return write_analytics(clean_enriched(sources, year, max_seconds), path, table)


def store_rejected_trips(sources: TripSources, path: str, year: int = 2025, max_seconds: int = DAY_SECONDS) -> DataFrame:
    """Store every raw row the build drops, with its first failing rule, apart from the table."""
    rejected = rejected_trips(unified(sources), year, max_seconds)
    write_rejected(rejected, path)
    spark = rejected.sparkSession
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)
