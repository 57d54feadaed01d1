"""What metered trips earned, and which of them were refunded.

Both reports are one scan and one aggregate.  Amounts are summed as they stand,
so a month's total can be compared with the sum of its parts.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import count_where
from farebox.operators.cleaning import DAY_SECONDS, is_clean
from farebox.schemas import METERED_TYPES

# What a metered trip's total is made of.
PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "ehail_fee",
)
# Amounts are whole cents; less than half a cent is floating-point noise.
HALF_CENT = 0.005


def monthly_revenue(t: DataFrame) -> DataFrame:
    """pickup_month, trip_type, trips, the sum of each part and of the total, unbalanced_trips.

    A sum skips NULLs and is NULL where a feed does not carry the amount.  A trip
    is unbalanced when its total differs from the sum of its parts (NULL counts
    as 0) by more than half a cent.
    """
    parts = reduce(add, [F.coalesce(F.col(c), F.lit(0.0)) for c in PARTS])
    metered = t.where(F.col("trip_type").isin(*METERED_TYPES))
    return metered.groupBy("pickup_month", "trip_type").agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.sum(c).alias(c) for c in (*PARTS, "total_amount")],
        count_where(F.abs(F.col("total_amount") - parts) > HALF_CENT).alias("unbalanced_trips"),
    ).orderBy("pickup_month", "trip_type")


# What a refund has in common with the trip that it cancels, besides the fare.
SAME_TRIP = ("trip_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id")


def match_refunds(u: DataFrame, year: int = 2025, max_seconds: int = DAY_SECONDS) -> DataFrame:
    """Refunds of the unified trips ``u`` next to the clean trips they cancel.

    A refund is a metered row with a negative fare; cleaning drops it but keeps
    the cancelled trip, which agrees in :data:`SAME_TRIP` (NULL equals NULL) and has
    the same fare with the sign turned.  One row per such combination that has a
    refund: ``refunded_fare``, ``refunds``, ``charges`` (0 if none) and
    ``cancelled_trips``, the smaller of the two.

    Refunds and charges meet in one aggregate, not in a join, so the feeds are
    read once and rows repeated any number of times are counted before the shuffle.
    """
    fare = F.col("fare_amount")
    refund = fare < 0
    both = u.where(F.col("trip_type").isin(*METERED_TYPES) & (refund | ((fare > 0) & is_clean(year, max_seconds))))
    counts = both.groupBy(*SAME_TRIP, F.abs(fare).alias("refunded_fare")).agg(
        count_where(refund).alias("refunds"), count_where(~refund).alias("charges")
    )
    return counts.where("refunds > 0").withColumn("cancelled_trips", F.least("refunds", "charges"))
