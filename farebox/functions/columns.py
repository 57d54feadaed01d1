"""Column expressions shared by the operators.

Everything here returns a JVM-side ``Column``: no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full English weekday names, indexed by Spark's dayofweek (1 Sunday .. 7 Saturday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time.

    Built from text, so neither the Python process's zone nor the session zone
    can shift it (a Python ``datetime`` literal would pass through both).
    """
    if isinstance(ts, dt.datetime):
        text = ts.isoformat(sep=" ")
    elif isinstance(ts, dt.date):
        text = f"{ts.isoformat()} 00:00:00"
    else:
        text = dt.datetime.fromisoformat(ts).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero.

    Both sides are wall-clock ``timestamp_ntz`` values; subtracting them gives a
    day-time interval that ignores the session time zone, so a daylight-saving
    jump (02:30 to 03:30 on a spring-forward night) still measures 3,600 s.
    NULL when either side is NULL.
    """
    return (col_of(end) - col_of(start)).cast("interval second").cast("bigint")



def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null_sql(expr: str) -> str:
    """SQL text: a floating NaN counts as missing."""
    return f"nanvl({expr}, CAST(NULL AS DOUBLE))"


def finite_to_long_sql(expr: str) -> str:
    """SQL text: round a double half away from zero into a bigint.

    NaN, infinities and values beyond the bigint range become NULL.
    """
    return (
        f"CASE WHEN isnan({expr}) OR abs({expr}) = CAST('Infinity' AS DOUBLE) THEN NULL "
        f"ELSE try_cast(round({expr}, 0) AS BIGINT) END"
    )




def round_half_away(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    Scales, rounds to a whole number and scales back, so that the binary value
    is rounded (1.005, stored just below the half, becomes 1.0).
    """
    scale = float(10**digits)
    return F.round(col_of(c) * F.lit(scale), 0) / F.lit(scale)


def count_where(cond: Column) -> Column:
    """Count rows where ``cond`` is true; NULL counts as false; 0 on empty input."""
    return F.count(F.when(cond, F.lit(1)))


# In a table of summed-up trips: how many trips a row stands for.
ROWS = "_rows"


def count_rows(df: DataFrame, cond: Column | None = None) -> Column:
    """Count the trips of ``df`` (where ``cond`` is true), also if :func:`sum_up` has made it."""
    if ROWS not in df.columns:
        return F.count(F.lit(1)) if cond is None else count_where(cond)
    return F.coalesce(F.sum(F.col(ROWS) if cond is None else F.when(cond, F.col(ROWS))), F.lit(0))


def sum_up(df: DataFrame, *keys: str) -> DataFrame:
    """One row for each combination of ``keys``, with the number of trips that it stands for."""
    return df.groupBy(*keys).agg(count_rows(df).alias(ROWS))


def weekday_name(dayofweek: str | Column) -> Column:
    """Weekday name for a 1 (Sunday) .. 7 (Saturday) day number; NULL for NULL."""
    day = col_of(dayofweek)
    name = F.when(day == 1, F.lit(WEEKDAY_NAMES[0]))
    for number, text in enumerate(WEEKDAY_NAMES[1:], start=2):
        name = name.when(day == number, F.lit(text))
    return name


def rounded_ratio(part: str | Column, whole: str | Column, digits: int, times: int = 1) -> Column:
    """times * part / whole for counts, rounded half away from zero to ``digits`` decimals.

    Works on whole numbers until the last step, so a tie such as 23/40 (0.575) is
    seen as one, which its binary quotient hides.  NULL when ``whole`` is 0.
    """
    scale = 10**digits
    part, whole = col_of(part).cast("bigint"), F.nullif(col_of(whole).cast("bigint"), F.lit(0))
    doubled = F.abs(part) * F.lit(2 * times * scale) + F.abs(whole)
    steps = (doubled - doubled % (F.abs(whole) * 2)) / (F.abs(whole) * 2)
    return F.signum(part) * F.signum(whole) * F.round(steps, 0) / F.lit(float(scale)) + F.lit(0.0)  # no -0.0


def share_pct(count: str | Column, total: str | Column, digits: int = 2) -> Column:
    """100 * count / total of two counts, rounded half away from zero; NULL when total is 0."""
    return rounded_ratio(count, total, digits, times=100)
