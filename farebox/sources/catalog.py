"""Catalog helpers: namespace, SQL names for the sources, schema listing and previews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.functions.columns import quote

DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("ordinal_position", T.LongType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
)


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace ``name`` if it is missing (optionally at ``location``)."""
    stmt = f"CREATE DATABASE IF NOT EXISTS {quote(name)}"
    if location:
        stmt += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(stmt)


def register_external_tables(spark: SparkSession, database: str, paths: Mapping[str, str]) -> None:
    """Register Parquet files read in place as tables ``database.name`` (replacing earlier ones)."""
    for name, path in paths.items():
        qualified = f"{quote(database)}.{quote(name)}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Give each DataFrame a temporary SQL name, replacing an earlier view of that name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def describe_sources(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """src, column_name, ordinal_position, data_type for every column of every source.

    Types are the lower-case SQL names Spark reports (bigint, double, string,
    timestamp_ntz); names keep the sources' own casing.  Only schemas are read.
    """
    rows = [
        (src, name, i + 1, dtype)
        for src, df in frames.items()
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a source, unordered, with its own columns."""
    return df.limit(n)
