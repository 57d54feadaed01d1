"""Storage of the analytical table: full replacement, date partitions, order within dates, catalog name."""

from __future__ import annotations

import os

from compare import bag_diff
from farebox.plans.build import build_trip_analytics, clean_enriched, store_rejected_trips, unified
from farebox.sources.feeds import TripSources
from farebox.schemas import ANALYTICAL_NAMES


def test_build_replaces_never_appends(spark, data_dir, tmp_path):
    sources = TripSources.from_folder(spark, str(data_dir / "sf0.001"))
    path = str(tmp_path / "trips")
    first = build_trip_analytics(sources, path).count()
    again = build_trip_analytics(sources, path)
    assert again.count() == first == clean_enriched(sources).count()
    assert again.columns == ANALYTICAL_NAMES
    dates = [d for d in os.listdir(path) if d.startswith("pickup_date=")]
    assert len(dates) == again.select("pickup_date").distinct().count()


def test_rows_are_ordered_within_each_stored_date(spark, data_dir, tmp_path):
    sources = TripSources.from_folder(spark, str(data_dir / "sf0.01"))
    path = tmp_path / "trips"
    build_trip_analytics(sources, str(path))
    import pyarrow.parquet as pq

    for folder in sorted(os.listdir(path))[:40]:
        if not folder.startswith("pickup_date="):
            continue
        for f in sorted(os.listdir(path / folder)):
            if f.endswith(".parquet"):
                keys = pq.read_table(path / folder / f, columns=["trip_type", "pu_location_id"]).to_pylist()
                as_tuples = [(k["trip_type"], -1 if k["pu_location_id"] is None else k["pu_location_id"]) for k in keys]
                assert as_tuples == sorted(as_tuples)


def test_build_registers_catalog_table(spark, data_dir, tmp_path):
    sources = TripSources.from_folder(spark, str(data_dir / "sf0.001"))
    path = str(tmp_path / "named")
    t = build_trip_analytics(sources, path, table="trips_analytics_test")
    try:
        named = spark.table("trips_analytics_test").select(*ANALYTICAL_NAMES)
        assert not bag_diff(named.collect(), t.collect())
    finally:
        spark.sql("DROP TABLE IF EXISTS trips_analytics_test")


def test_rejected_plus_kept_equals_unified_by_type(spark, data_dir, tmp_path):
    sources = TripSources.from_folder(spark, str(data_dir / "odd"))
    rejected = store_rejected_trips(sources, str(tmp_path / "rejected"))
    kept = clean_enriched(sources)
    total = {r["trip_type"]: r["count"] for r in unified(sources).groupBy("trip_type").count().collect()}
    parts = {}
    for df in (rejected, kept):
        for r in df.groupBy("trip_type").count().collect():
            parts[r["trip_type"]] = parts.get(r["trip_type"], 0) + r["count"]
    assert parts == total
