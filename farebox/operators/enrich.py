"""Derived columns of the analytical table: zone names, calendar parts, duration, tip rate.

The zone lookup is a dimension of a few hundred rows.  It is broadcast to the
trip scan only after a runtime check proves it small and keyed by unique ids
(a repeated id would multiply trips).  Past the size limit the join falls back
to a shuffle join that keeps NULL ids out of the shuffle: for-hire trips are
mostly NULL-located, and a shuffle on a NULL key would pile them onto one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import elapsed_seconds, quote, weekday_name
from farebox.schemas import ANALYTICAL_NAMES, UNIFIED_NAMES

# Largest zone lookup (rows) that is shipped whole to every executor.
ZONE_BROADCAST_MAX_ROWS = 200_000

_SIDES = (("pickup", "pu_location_id"), ("dropoff", "do_location_id"))


def zone_lookup_fits_broadcast(zones: DataFrame, max_rows: int = ZONE_BROADCAST_MAX_ROWS) -> bool:
    """True when the lookup has at most ``max_rows`` rows; raises on repeated ids."""
    rows, ids = zones.agg(F.count(F.lit(1)), F.count_distinct("LocationID")).first()
    if rows != ids:
        raise ValueError(f"zone lookup repeats LocationID values ({rows} rows, {ids} distinct ids)")
    return rows <= max_rows


def _zone_side(zones: DataFrame, side: str) -> DataFrame:
    return zones.select(
        F.col("LocationID").alias(f"_{side}_zone_id"),
        F.col("Borough").alias(f"{side}_borough"),
        F.col("Zone").alias(f"{side}_zone"),
        F.col("service_zone").alias(f"{side}_service_zone"),
    )


def _join_side(trips: DataFrame, zones: DataFrame, side: str, key: str, broadcast: bool) -> DataFrame:
    lookup = _zone_side(zones, side)
    id_col = f"_{side}_zone_id"
    if broadcast:
        joined = trips.join(F.broadcast(lookup), F.col(key) == F.col(id_col), "left")
        return joined.drop(id_col)
    # Shuffle path: rows without an id cannot match, so they bypass the join.
    names = [c for c in lookup.columns if c != id_col]
    located = trips.where(F.col(key).isNotNull()).join(lookup, F.col(key) == F.col(id_col), "left").drop(id_col)
    unlocated = trips.where(F.col(key).isNull()).select(
        "*", *[F.lit(None).cast("string").alias(n) for n in names]
    )
    return located.unionByName(unlocated)


def add_zones(u: DataFrame, zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Append pickup and dropoff borough, zone and service zone from the lookup.

    Row count is unchanged: a NULL or unknown id keeps the row with NULL names.
    ``broadcast=None`` decides by :func:`zone_lookup_fits_broadcast`.
    """
    if broadcast is None:
        broadcast = zone_lookup_fits_broadcast(zones)
    out = u
    for side, key in _SIDES:
        out = _join_side(out, zones, side, key, broadcast)
    added = [f"{side}_{part}" for side, _ in _SIDES for part in ("borough", "zone", "service_zone")]
    return out.selectExpr(*[quote(c) for c in [*u.columns, *added]])


def add_calendar(u: DataFrame) -> DataFrame:
    """Append pickup date, year, month, weekday (1 Sunday), weekday name, hour and day type.

    All parts come from the wall-clock pickup with no zone conversion.  A NULL
    pickup gives NULL parts and day type ``weekday``.
    """
    date = F.to_date(F.col("pickup_datetime"))
    dow = F.dayofweek(date).cast("bigint")
    return u.select(
        "*",
        date.alias("pickup_date"),
        F.year(date).cast("bigint").alias("pickup_year"),
        F.month(date).cast("bigint").alias("pickup_month"),
        dow.alias("pickup_dayofweek"),
        weekday_name(dow).alias("pickup_dayname"),
        F.hour(F.col("pickup_datetime")).cast("bigint").alias("pickup_hour"),
        F.when(dow.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"),
    )


def add_duration(u: DataFrame) -> DataFrame:
    """Append ``trip_duration_min``: elapsed whole seconds / 60, unaltered sign and size."""
    secs = elapsed_seconds("pickup_datetime", "dropoff_datetime")
    return u.withColumn("trip_duration_min", secs.cast("double") / F.lit(60.0))


def add_tip_rate(u: DataFrame) -> DataFrame:
    """Append ``tip_rate`` = tip / fare for every payment type; NULL for a 0 or NULL fare."""
    return u.withColumn(
        "tip_rate", F.try_divide(F.col("tip_amount"), F.nullif(F.col("fare_amount"), F.lit(0.0)))
    )


def enrich(u: DataFrame, zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """All derived columns, in analytical-table order (25 unified + 15 derived)."""
    unified = u.selectExpr(*[quote(c) for c in UNIFIED_NAMES])
    out = add_tip_rate(add_duration(add_calendar(add_zones(unified, zones, broadcast))))
    return out.selectExpr(*[quote(c) for c in ANALYTICAL_NAMES])
