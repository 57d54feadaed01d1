"""Readers: files whose physical types drift, the zone CSV, schema listing."""

from __future__ import annotations

import math

import pytest

from farebox.sources.catalog import describe_sources
from farebox.sources.feeds import read_drifted_files, read_zones
from farebox.schemas import YELLOW_SCHEMA


def _write(spark, rows, ddl, path):
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(str(path))


def test_drifted_months_read_as_one_table(spark, tmp_path):
    # Two made-up monthly files: counts stored as bigint in one, as double in the other.
    ddl_long = "VendorID bigint, passenger_count bigint, RatecodeID bigint, trip_distance double"
    ddl_double = "VendorID bigint, passenger_count double, RatecodeID double, trip_distance double"
    _write(spark, [(1, 2, 1, 1.5), (1, 2, 1, 1.5)], ddl_long, tmp_path / "m01")
    _write(
        spark,
        [(2, 1.0, 5.0, 2.0), (2, 2.5, -2.5, 3.0), (2, float("nan"), float("inf"), float("nan")), (2, None, 99.0, 4.0)],
        ddl_double,
        tmp_path / "m02",
    )
    from pyspark.sql import types as T

    target = T.StructType([f for f in YELLOW_SCHEMA.fields if f.name in ("VendorID", "passenger_count", "RatecodeID", "trip_distance")])
    df = read_drifted_files(spark, [str(tmp_path / "m01"), str(tmp_path / "m02")], target)
    assert df.dtypes == [("VendorID", "bigint"), ("passenger_count", "bigint"), ("trip_distance", "double"), ("RatecodeID", "bigint")]
    rows = sorted(
        ((r["VendorID"], r["passenger_count"], r["RatecodeID"], r["trip_distance"]) for r in df.collect()),
        key=lambda x: (x[0], str(x[3])),
    )
    assert rows[:2] == [(1, 2, 1, 1.5), (1, 2, 1, 1.5)]
    rest = {r[3] if not (isinstance(r[3], float) and math.isnan(r[3])) else "nan": (r[1], r[2]) for r in rows[2:]}
    assert rest == {2.0: (1, 5), 3.0: (3, -3), "nan": (None, None), 4.0: (None, 99)}


def test_zone_csv_declared_schema_and_failfast(spark, tmp_path):
    # Zone rows made up for the test.
    good = tmp_path / "zones.csv"
    good.write_text('LocationID,Borough,Zone,service_zone\n1,Westport,Airfield,Airfield Zone\n264,Unknown,N/A,N/A\n265,,Outside Region,\n')
    rows = read_zones(spark, str(good)).collect()
    assert [tuple(r) for r in rows] == [(1, "Westport", "Airfield", "Airfield Zone"), (264, "Unknown", "N/A", "N/A"), (265, None, "Outside Region", None)]
    bad = tmp_path / "bad.csv"
    bad.write_text("LocationID,Borough,Zone,service_zone\nx1,Westport,Airfield,Airfield Zone\n")
    with pytest.raises(Exception):
        read_zones(spark, str(bad)).collect()


def test_describe_sources_lists_columns_in_order(spark, data_dir):
    folder = data_dir / "sf0.001"
    frames = {
        "yellow": spark.read.parquet(str(folder / "yellow_trips.parquet")),
        "yellow_float": spark.read.parquet(str(folder / "yellow_trips_float.parquet")),
    }
    rows = describe_sources(spark, frames).collect()
    y = [(r["column_name"], r["data_type"]) for r in rows if r["src"] == "yellow"]
    f = [(r["column_name"], r["data_type"]) for r in rows if r["src"] == "yellow_float"]
    assert [n for n, _ in y] == [n for n, _ in f]
    differ = [n for (n, a), (_, b) in zip(y, f) if a != b]
    assert differ == ["passenger_count", "RatecodeID"]
    assert [r["ordinal_position"] for r in rows if r["src"] == "yellow"] == list(range(1, 21))


def test_one_folder_with_drifted_files(spark, tmp_path):
    # Made-up files in one folder: the same column stored as bigint and as double.
    folder = tmp_path / "feed"
    spark.createDataFrame([(1, 3)], "VendorID bigint, passenger_count bigint").coalesce(1).write.parquet(str(folder / "a"))
    spark.createDataFrame([(2, 2.5)], "VendorID bigint, passenger_count double").coalesce(1).write.parquet(str(folder / "b"))
    from pyspark.sql import types as T

    target = T.StructType([T.StructField("VendorID", T.LongType()), T.StructField("passenger_count", T.LongType())])
    rows = sorted(tuple(r) for r in read_drifted_files(spark, str(folder / "*"), target).collect())
    assert rows == [(1, 3), (2, 3)]


def test_many_files_that_drift_in_the_middle_take_one_scan_per_layout(spark, tmp_path):
    # Made-up monthly files of one feed; three in the middle store the count as double.
    from pyspark.sql import types as T

    folder = tmp_path / "feed"
    for month in range(9):
        kind = "double" if 3 <= month < 6 else "bigint"
        one = spark.range(1).selectExpr(f"{month}L AS VendorID", f"CAST({month} AS {kind}) AS passenger_count")
        one.coalesce(1).write.parquet(str(folder / f"m{month}"))
    target = T.StructType([T.StructField("VendorID", T.LongType()), T.StructField("passenger_count", T.LongType())])
    df = read_drifted_files(spark, str(folder / "*"), target)
    assert sorted(tuple(r) for r in df.collect()) == [(month, month) for month in range(9)]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2


@pytest.mark.parametrize("footers", [True, False])
def test_types_that_alternate_take_one_scan_per_layout(spark, tmp_path, monkeypatch, footers):
    """Made-up monthly files; without readable footers the files are halved until they agree."""
    from pyspark.errors import PySparkException
    from pyspark.sql import types as T

    from farebox.sources import feeds

    def unreadable(*_):
        raise PySparkException("only Spark can open these files")

    if not footers:
        monkeypatch.setattr(feeds, "_layouts", unreadable)
    for month in range(6):
        one = spark.range(1).selectExpr(f"{month}L AS VendorID", f"CAST({month} AS {'double' if month % 2 else 'bigint'}) AS passenger_count")
        one.coalesce(1).write.parquet(str(tmp_path / f"feed/a month {month}"))
    target = T.StructType([T.StructField("VendorID", T.LongType()), T.StructField("passenger_count", T.LongType())])
    df = read_drifted_files(spark, str(tmp_path / "feed/*"), target)
    assert sorted(tuple(r) for r in df.collect()) == [(month, month) for month in range(6)]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2


def test_build_from_a_zone_csv_matches_the_parquet_lookup(spark, data_dir, tmp_path):
    import pyarrow.parquet as pq

    from compare import bag_diff
    from farebox.plans.build import clean_enriched
    from farebox.sources.feeds import TripSources

    folder = data_dir / "sf0.001"
    csv = tmp_path / "taxi_zones.csv"
    pq.read_table(folder / "taxi_zones.parquet").to_pandas().to_csv(csv, index=False)
    feeds = dict(
        yellow=[str(folder / "yellow_trips.parquet"), str(folder / "yellow_trips_float.parquet")],
        green=str(folder / "green_trips.parquet"),
        fhv=str(folder / "fhv_trips.parquet"),
    )
    from_csv = clean_enriched(TripSources.from_paths(spark, zones=str(csv), **feeds))
    from_parquet = clean_enriched(TripSources.from_paths(spark, zones=str(folder / "taxi_zones.parquet"), **feeds))
    assert not bag_diff(from_csv.collect(), from_parquet.collect())
