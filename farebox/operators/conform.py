"""Conform the three trip feeds to one 25-column schema and union them.

Each feed becomes one projection: a literal ``trip_type`` tag, renamed and
type-aligned columns, and typed NULLs for what the feed does not carry.  The
projections are plain ``select``s, so Catalyst prunes unused columns and pushes
predicates on the renamed columns down into each feed's Parquet scan; filtering
on the literal tag removes whole feeds from a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farebox.functions.columns import finite_to_long_sql, nan_to_null_sql, quote
from farebox.schemas import (
    FHV_RENAMES,
    GREEN_ABSENT,
    GREEN_RENAMES,
    UNIFIED_COLUMNS,
    UNIFIED_NAMES,
    YELLOW_ABSENT,
    YELLOW_RENAMES,
)


def _typed(ref: str, src_type: T.DataType, dtype: T.DataType) -> str:
    """SQL text aligning one feed column to its unified type; NaN counts as missing."""
    if src_type == dtype:
        out = ref
    elif isinstance(dtype, T.LongType) and isinstance(src_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        out = finite_to_long_sql(f"CAST({ref} AS DOUBLE)")
    else:
        out = f"try_cast({ref} AS {dtype.simpleString()})"
    if isinstance(dtype, T.DoubleType):
        out = nan_to_null_sql(out)
    return out


def _conform(raw: DataFrame, tag: str, renames: dict[str, str], absent: set[str]) -> DataFrame:
    """One projection, handed to Spark as a single list of SQL expressions."""
    by_lower = {f.name.lower(): f for f in raw.schema.fields}
    exprs: list[str] = []
    for name, dtype in UNIFIED_COLUMNS:
        if name == "trip_type":
            exprs.append(f"'{tag}' AS trip_type")
            continue
        if name in absent:
            exprs.append(f"CAST(NULL AS {dtype.simpleString()}) AS {quote(name)}")
            continue
        src_name = renames.get(name, name)
        src = by_lower.get(src_name.lower())
        if src is None:
            raise ValueError(f"{tag} feed lacks column {src_name!r}")
        exprs.append(f"{_typed(quote(src.name), src.dataType, dtype)} AS {quote(name)}")
    return raw.selectExpr(*exprs)


def conform_yellow(raw: DataFrame) -> DataFrame:
    """Yellow feed -> unified schema, tagged ``yellow``; no e-hail or dispatch columns."""
    return _conform(raw, "yellow", YELLOW_RENAMES, YELLOW_ABSENT)


def conform_green(raw: DataFrame) -> DataFrame:
    """Green feed -> unified schema, tagged ``green``.

    The feed's own integer ``trip_type`` (street hail / dispatch) is discarded;
    the unified ``trip_type`` is the feed tag.
    """
    return _conform(raw, "green", GREEN_RENAMES, GREEN_ABSENT)


def conform_fhv(raw: DataFrame) -> DataFrame:
    """For-hire feed -> unified schema, tagged ``fhv``; 17 meter columns are NULL."""
    absent = {n for n in UNIFIED_NAMES if n not in FHV_RENAMES and n != "trip_type"}
    return _conform(raw, "fhv", FHV_RENAMES, absent)


def unify_trips(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Bag union of the three conformed feeds; repeated rows stay repeated."""
    return (
        conform_yellow(yellow)
        .unionByName(conform_green(green))
        .unionByName(conform_fhv(fhv))
    )
