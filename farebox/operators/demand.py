"""Demand by place and time: forecasts, surges, and gaps in what the feeds deliver.

Each report counts trips once, by place or feed and by date and hour; everything after that works on the counts,
which don't grow with the number of trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import rounded_ratio
from farebox.functions.text import trim_ws
from farebox.operators.cleaning import in_year
from farebox.schemas import METERED_TYPES, TRIP_TYPES
from farebox.session import work_root

FORECAST_WEEKS = 8
# How many trips' worth of trust the pattern of the whole city gets against a zone's own counts.
CITY_TRIPS = 2.0


def _dates(first: dt.date, last: dt.date) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _year(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def forecast_demand(
    t: DataFrame,
    zones: DataFrame,
    first: dt.date = dt.date(2025, 12, 1),
    last: dt.date = dt.date(2025, 12, 31),
    weeks: int = FORECAST_WEEKS,
) -> DataFrame:
    """Metered pickups expected in every lookup zone and hour from ``first`` to ``last``, next to the actual ones.

    The forecast is the zone's mean for that weekday and hour over the ``weeks`` before ``first``.  Where a zone has
    few trips, it leans on the zone's total spread over the week as in the whole city.
    """
    since = first - dt.timedelta(weeks=weeks)
    in_reach = F.col("trip_type").isin(*METERED_TYPES) & F.col("pickup_date").between(F.lit(since), F.lit(last))
    work_root(t.sparkSession)
    counts = t.where(in_reach).groupBy(F.col("pu_location_id").alias("zone_id"), "pickup_date", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips")
    ).checkpoint(eager=True)
    weekday = F.dayofweek("pickup_date").alias("weekday")
    before = counts.where(F.col("pickup_date") < F.lit(first)).groupBy("zone_id", weekday, "pickup_hour").agg(F.sum("trips").alias("seen"))

    hours = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias("pickup_hour")
    ids = zones.select(F.col("LocationID").alias("zone_id"))
    week = ids.select("zone_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday")).select("*", hours)
    keys = ["zone_id", "weekday", "pickup_hour"]
    seen = week.join(before, keys, "left").select(*keys, F.coalesce("seen", F.lit(0)).alias("seen"))
    in_zone, in_hour, in_all = (F.sum("seen").over(Window.partitionBy(*by)) for by in (["zone_id"], ["weekday", "pickup_hour"], []))
    spread = seen.withColumn("usual", F.try_divide(in_zone * in_hour, in_all * weeks))
    expected = F.try_divide(F.col("seen") + CITY_TRIPS, weeks + F.try_divide(F.lit(CITY_TRIPS), "usual"))
    profile = spread.select(*keys, F.coalesce(expected, F.lit(0.0)).alias("predicted"))

    grid = ids.select("zone_id", _dates(first, last).alias("pickup_date")).select("*", weekday, hours)
    joined = grid.join(profile, keys).join(counts, ["zone_id", "pickup_date", "pickup_hour"], "left")
    return joined.select("zone_id", "pickup_date", "pickup_hour", F.coalesce("trips", F.lit(0)).alias("trips"), "predicted")


def zone_surges(t: DataFrame, zones: DataFrame, year: int = 2025) -> DataFrame:
    """Each pickup zone's hour that rose furthest above what its weekday and hour usually bring.

    ``usual_pickups`` is the mean over all dates of ``year`` with that weekday, those without trips included.
    Hours are compared by their rounded ``excess``; of equal ones the earliest counts.
    """
    first, last = _year(year)
    days = [sum((first + dt.timedelta(days=i)).isoweekday() % 7 == d for i in range((last - first).days + 1)) for d in range(7)]
    counts = t.where(F.col("pu_location_id").isNotNull()).groupBy("pu_location_id", "pickup_date", "pickup_hour").agg(F.count(F.lit(1)).alias("pickups"))
    weekday = F.dayofweek("pickup_date")
    of_weekday = F.element_at(F.array(*map(F.lit, days)), weekday).cast("bigint")
    same = F.sum("pickups").over(Window.partitionBy("pu_location_id", weekday, "pickup_hour"))
    hours = counts.select(
        "*", rounded_ratio(same, of_weekday, 2).alias("usual_pickups"), rounded_ratio(F.col("pickups") * of_weekday - same, of_weekday, 2).alias("excess")
    )
    top = F.min(F.struct(-F.col("excess"), "pickup_date", "pickup_hour", "pickups", "usual_pickups", "excess")).alias("top")
    names = zones.select(F.col("LocationID").alias("pu_location_id"), F.col("Zone").alias("pickup_zone"))
    return hours.groupBy("pu_location_id").agg(top).join(names, "pu_location_id", "left").select(
        "pu_location_id", "pickup_zone", "top.pickup_date", "top.pickup_hour", "top.pickups", "top.usual_pickups", "top.excess"
    )


def incomplete_deliveries(u: DataFrame, year: int = 2025) -> DataFrame:
    """Per feed and date of ``year``: raw trips against the median of that weekday, and whether the delivery looks incomplete.

    A date is suspect if a feed has less than half its usual trips while another has half or more; when all
    fall short, as on a holiday, the day was quiet.
    """
    counts = u.where(in_year(year)).groupBy("trip_type", F.to_date("pickup_datetime").alias("pickup_date")).agg(F.count(F.lit(1)).alias("raw_trips"))
    types = u.sparkSession.createDataFrame([(name,) for name in TRIP_TYPES], "trip_type string")
    every = types.select("trip_type", _dates(*_year(year)).alias("pickup_date"))
    filled = every.join(counts, ["trip_type", "pickup_date"], "left").withColumn("raw_trips", F.coalesce("raw_trips", F.lit(0)))
    usual = F.median("raw_trips").over(Window.partitionBy("trip_type", F.dayofweek("pickup_date")))
    rated = filled.withColumn("usual_trips", usual).withColumn("pct_of_usual", F.try_divide(100.0 * F.col("raw_trips"), "usual_trips"))
    others_fine = F.max(F.coalesce(F.col("pct_of_usual") >= 50, F.lit(False))).over(Window.partitionBy("pickup_date"))
    return rated.withColumn("is_suspect", F.coalesce(F.col("pct_of_usual") < 50, F.lit(False)) & others_fine)


def _base_days(u: DataFrame, year: int) -> DataFrame:
    """For-hire trips ``n`` of each dispatching base and date of ``year``."""
    base = F.nullif(F.upper(trim_ws(F.col("dispatching_base_num"))), F.lit("")).alias("base")
    return u.where((F.col("trip_type") == "fhv") & in_year(year)).groupBy(base, F.to_date("pickup_datetime").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def base_silences(u: DataFrame, year: int = 2025) -> DataFrame:
    """Per dispatching base with trips in ``year``: its longest run of dates without any, and the trips that it may hide.

    Base numbers are compared without case and padding; rows without one form the group with ``base`` NULL.
    ``missed_trips`` assumes the base's mean over its active dates.  Of equally long silences the earliest counts.
    """
    first, last = _year(year)
    bases = _base_days(u, year).groupBy("base").agg(F.sum("n").alias("trips"), F.count(F.lit(1)).alias("active_days"), F.sort_array(F.collect_list("day")).alias("days"))
    # The dates around each silence: the base's own, and those just outside the year.
    starts = F.concat(F.array(F.lit(first - dt.timedelta(days=1))), "days")
    ends = F.concat("days", F.array(F.lit(last + dt.timedelta(days=1))))
    silences = F.zip_with(starts, ends, lambda a, b: F.struct((F.date_diff(b, a) - 1).alias("length"), F.date_diff(F.lit(last), a).alias("left")))
    longest = F.array_max(silences)
    days = F.col("longest.length").cast("bigint")
    return bases.select("*", longest.alias("longest")).select(
        "base", "trips", "active_days", days.alias("silence_days"),
        F.when(days > 0, F.date_sub(F.lit(last), F.col("longest.left") - 1)).alias("silence_start"),
        (days * F.col("trips") / F.col("active_days")).alias("missed_trips"),
    )


def active_bases(u: DataFrame, year: int = 2025, days: int = 28) -> DataFrame:
    """Per date of ``year``: for-hire trips, and how many dispatching bases had any that day, in the last ``days`` days, and for the first time.

    Base numbers are compared without case and padding; trips without one count as trips only.  What happened before
    the year is not looked at, so its first days look back less far, and every base is new once.
    """
    first, last = _year(year)
    dated = _base_days(u, year)
    on_day = dated.groupBy("day").agg(F.sum("n").alias("trips"), F.count("base").alias("active_bases"))
    named = dated.where(F.col("base").isNotNull())
    until = F.least(F.date_add("day", days - 1), F.lit(last))
    seen = named.select("base", F.explode(F.sequence(F.col("day"), until)).alias("day")).distinct()
    recent = seen.groupBy("day").agg(F.count(F.lit(1)).alias("recent_bases"))
    new = named.groupBy("base").agg(F.min("day").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("new_bases"))
    every = u.sparkSession.range(1).select(_dates(first, last).alias("day"))
    joined = every.join(on_day, "day", "left").join(recent, "day", "left").join(new, "day", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("trips", "active_bases", "recent_bases", "new_bases")]
    return joined.select(F.col("day").alias("pickup_date"), *counts)
