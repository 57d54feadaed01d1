"""Plan shape: pruned and filtered scans, broadcast lookups, no Python in the plan, pruned dates."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.operators import analyses as A
from farebox.plans.build import build_trip_analytics, clean_enriched
from farebox.sources.feeds import TripSources


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def no_cached_trips(spark):
    """Spark puts tables that other tests have cached into any plan that matches them, in place of the scans."""
    spark.catalog.clearCache()


def test_build_plan_pushes_filters_and_broadcasts_zones(spark, data_dir):
    sources = TripSources.from_folder(spark, str(data_dir / "sf0.001"))
    t = A.top_pickup_zones(clean_enriched(sources))
    t.collect()
    plan = t._jdf.queryExecution().executedPlan().toString() + t._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    sources = TripSources.from_folder(spark, str(data_dir / "sf0.001"))
    df = A.hourly_volume(clean_enriched(sources))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "fare_amount" in text  # needed by the meter rule
    assert "congestion_surcharge" not in text and "cbd_congestion_fee" not in text


def test_day_drilldown_prunes_stored_dates(spark, data_dir, tmp_path):
    sources = TripSources.from_folder(spark, str(data_dir / "sf0.001"))
    t = build_trip_analytics(sources, str(tmp_path / "trips"))
    df = A.day_drilldown(t, dt.date(2025, 3, 9))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in text and "19060" in text or "2025-03-09" in text


def test_zone_join_without_broadcast_matches_and_keeps_nulls_out_of_the_shuffle(spark, data_dir):
    from compare import bag_diff
    from farebox.operators.enrich import add_zones
    from farebox.plans.build import unified

    sources = TripSources.from_folder(spark, str(data_dir / "odd"))
    u = unified(sources)
    shuffled = add_zones(u, sources.zones, broadcast=False)
    broadcast = add_zones(u, sources.zones, broadcast=True)
    assert shuffled.columns == broadcast.columns
    assert not bag_diff(shuffled.collect(), broadcast.collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = add_zones(u, sources.zones, broadcast=False)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Located rows go through the shuffle join; the NULL-id rows are a separate
    # union branch, and the id filters reach the feeds' scans.
    assert "SortMergeJoin" in text and text.startswith("Union")
    assert "IsNotNull(PULocationID)" in text and "IsNull(PULocationID)" in text


def test_metered_analyses_skip_the_for_hire_feed(spark, data_dir):
    sources = TripSources.from_folder(spark, str(data_dir / "sf0.001"))
    for df in (A.tip_behavior(clean_enriched(sources)), A.fare_by_distance(clean_enriched(sources))):
        df.collect()
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "fhv_trips.parquet" not in text and "green_trips.parquet" in text
