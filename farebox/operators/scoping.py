"""Query rules for ad-hoc questions, as reusable operators.

Fare, distance and passenger questions need metered trips; tip questions need
metered card trips; geographic questions need the location columns they group
by to be present.  ``top_n_per_group`` keeps the top rows within every group so
a small trip type is not crowded out by a large one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.schemas import METERED_TYPES


def scope_trips(
    t: DataFrame, metered: bool = False, card: bool = False, located: Sequence[str] = ()
) -> DataFrame:
    """Keep the trips valid for a kind of question; columns unchanged."""
    cond = F.lit(True)
    if metered or card:
        cond = cond & F.col("trip_type").isin(*METERED_TYPES)
    if card:
        cond = cond & (F.col("payment_type") == 1)
    for c in located:
        cond = cond & F.col(c).isNotNull()
    return t.where(cond)


def top_n_per_group(
    t: DataFrame, group: Sequence[str] | str, keys: Sequence[str], n: int = 10, count_name: str = "trip_count"
) -> DataFrame:
    """Count rows by ``group`` + ``keys`` and keep exactly the top ``n`` per group.

    ``rn`` numbers each group's rows 1..n by count descending (ties broken by
    the keys).  Spark plans the ``rn <= n`` filter as a group limit that also
    runs before the shuffle, so a large group ships at most n rows per task.
    """
    group = [group] if isinstance(group, str) else list(group)
    keys = list(keys)
    counts = t.groupBy(*group, *keys).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(*group).orderBy(F.desc(count_name), *[F.col(k).asc_nulls_last() for k in keys])
    return (
        counts.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= n)
        .orderBy(*group, F.desc(count_name), "rn")
    )


def top_routes_per_type(t: DataFrame, n: int = 10) -> DataFrame:
    """trip_type, pickup_zone, dropoff_zone, trip_count, rn: top routes within each metered type."""
    scoped = scope_trips(t, metered=True, located=("pickup_zone", "dropoff_zone"))
    return top_n_per_group(scoped, "trip_type", ("pickup_zone", "dropoff_zone"), n)


def top_pickup_zones_per_borough(t: DataFrame, n: int = 5) -> DataFrame:
    """pickup_borough, pickup_zone, trip_count, rn: the busiest pickup zones within each borough.

    The per-group rule applied to geography: a small borough keeps its own top
    zones instead of being crowded out by the busiest one.
    """
    scoped = scope_trips(t, located=("pickup_borough", "pickup_zone"))
    return top_n_per_group(scoped, "pickup_borough", ("pickup_zone",), n)


def list_trips(
    t: DataFrame,
    where: Column | str | None = None,
    order_by: Sequence[Column | str] = (),
    n: int = 100,
) -> DataFrame:
    """Individual trips matching ``where`` (a Column or SQL condition), at most ``n`` rows.

    With ``order_by`` they are the first rows in that order (a top-k per task,
    then a merge); without, any matching rows.
    """
    rows = t if where is None else t.where(F.expr(where) if isinstance(where, str) else where)
    if order_by:
        rows = rows.orderBy(*order_by)
    return rows.limit(n)
