"""Readers for the raw trip feeds and the zone lookup.

Monthly trip files are read in place as Parquet.  A feed's files do not always
agree on physical types (a count stored as bigint in one month and as double in
another); a plain multi-file read, ``mergeSchema`` and an explicit schema all
fail on that, so :func:`read_drifted_files` reads each group of files that share
a physical schema on its own, aligns it to the feed's declared layout and
unions the groups.  The union is lazy and every branch keeps its own column
pruning and predicate pushdown.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote as quote_uri
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import finite_to_long_sql, quote
from farebox.schemas import (
    FHV_SCHEMA,
    GREEN_SCHEMA,
    YELLOW_SCHEMA,
    ZONE_LOOKUP_SCHEMA,
)

# File names of the raw tables inside a source folder.
YELLOW_FILES = ("yellow_trips.parquet", "yellow_trips_float.parquet")
GREEN_FILES = ("green_trips.parquet",)
FHV_FILES = ("fhv_trips.parquet",)
ZONE_FILE = "taxi_zones.parquet"
REPLIES_FILE = "model_replies.parquet"
STATEMENTS_FILE = "query_log.parquet"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType, T.DecimalType)


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def align_to_layout(df: DataFrame, target: T.StructType) -> DataFrame:
    """Project ``df`` onto ``target``: names matched ignoring case, types made equal.

    A floating value bound for an integral column is rounded half away from
    zero (NaN and infinities become NULL); any other mismatch is a safe cast
    that yields NULL on failure.  A missing column is an error.  The projection
    is handed to Spark as one list of SQL expressions.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    exprs: list[str] = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            raise ValueError(f"column {field.name!r} is missing; found {[f.name for f in df.schema.fields]}")
        ref = quote(src.name)
        type_name = field.dataType.simpleString()
        if src.dataType == field.dataType:
            expr = ref
        elif isinstance(field.dataType, _INTEGRAL) and isinstance(src.dataType, _FLOATING):
            expr = f"CAST({finite_to_long_sql(f'CAST({ref} AS DOUBLE)')} AS {type_name})"
        else:
            expr = f"try_cast({ref} AS {type_name})"
        exprs.append(f"{expr} AS {quote(field.name)}")
    return df.selectExpr(*exprs)



def _read_layouts(batches: Iterable) -> Iterator:
    """For Arrow batches of file names: each file with the column types that its footer declares."""
    import pyarrow as pa
    from pyarrow import fs, parquet

    for batch in batches:
        layouts = []
        for name in batch.column(0).to_pylist():
            system, path = fs.FileSystem.from_uri(quote_uri(name, safe="/:@"))
            with system.open_input_file(path) as file:
                layouts.append(str([(c.name.lower(), str(c.type)) for c in parquet.read_schema(file)]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(layouts, pa.string())], ["file", "layout"])


def _layouts(spark: SparkSession, files: list[str]) -> list[list[str]]:
    """``files`` grouped by the column types in their footers, which one job reads on the executors."""
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 256))
    groups = listed.mapInArrow(_read_layouts, "file string, layout string").groupBy("layout").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return sorted(r["files"] for r in groups.collect())


def _agreeing(spark: SparkSession, paths: list[str], files: list[str]) -> list[tuple[list[str], DataFrame]]:
    """Split ``files``, those under ``paths``, into groups that agree on all column types.

    Spark merges the schemas of many files on the executors.  If that fails, the files are grouped by their
    footers.  Where only Spark can open the files, each half of them is tried by itself instead; types
    change between months rather than from file to file, so that takes few reads.
    """
    try:
        return [(paths, spark.read.option("mergeSchema", "true").parquet(*paths))]
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error) or len(files) == 1:
            raise
    try:
        return [(some, spark.read.option("mergeSchema", "true").parquet(*some)) for some in _layouts(spark, files)]
    except (PySparkException, Py4JJavaError):
        pass
    half = len(files) // 2
    return [part for some in (files[:half], files[half:]) for part in _agreeing(spark, some, some)]


def _schema_groups(spark: SparkSession, paths: list[str]) -> dict[str, list[tuple[list[str], DataFrame]]]:
    """Group paths, or the files under them where those disagree, by physical schema."""
    groups: dict[str, list[tuple[list[str], DataFrame]]] = {}
    for p in paths:
        df = spark.read.parquet(p)
        files = sorted(map(unquote, df.inputFiles()))
        for members, scan in [([p], df)] if len(files) <= 1 else _agreeing(spark, [p], files):
            groups.setdefault(scan.schema.json(), []).append((members, scan))
    return groups


def read_drifted_files(
    spark: SparkSession, paths: str | Iterable[str], schema: T.StructType
) -> DataFrame:
    """Read Parquet files whose physical column types differ as one table in ``schema``.

    Files are grouped by their own footer schema; each group is one scan.
    Rows and duplicates are kept exactly; only types are aligned.
    """
    groups = _schema_groups(spark, _as_list(paths))
    if not groups:
        raise ValueError(f"no Parquet files under {paths!r}")
    parts = []
    for physical, members in groups.items():
        if len(members) == 1:
            scan = members[0][1]
        else:
            scan = spark.read.schema(T.StructType.fromJson(json.loads(physical))).parquet(*[p for some, _ in members for p in some])
        parts.append(align_to_layout(scan, schema))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_yellow(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """The yellow feed's monthly files as one 20-column table (drift tolerated)."""
    return read_drifted_files(spark, paths, YELLOW_SCHEMA)


def read_green(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """The green feed's monthly files as one 21-column table (drift tolerated)."""
    return read_drifted_files(spark, paths, GREEN_SCHEMA)


def read_fhv(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """The for-hire feed's monthly files as one 7-column table (drift tolerated)."""
    return read_drifted_files(spark, paths, FHV_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup: LocationID, Borough, Zone, service_zone.

    A ``.csv`` file is read with the declared schema, one header row and
    FAILFAST, so that a malformed id stops the read instead of becoming NULL.
    Anything else is read as Parquet.  Names and placeholders are kept as they
    are.
    """
    if path.lower().endswith(".csv"):
        return (
            spark.read.schema(ZONE_LOOKUP_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    return align_to_layout(spark.read.parquet(path), ZONE_LOOKUP_SCHEMA)


def read_replies(spark: SparkSession, path: str) -> DataFrame:
    """Logged raw replies of the text-to-SQL model."""
    return spark.read.parquet(path)


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Logged SQL statements submitted for screening."""
    return spark.read.parquet(path)


@dataclass(frozen=True)
class TripSources:
    """The raw inputs of one build: three trip feeds and the zone lookup."""

    yellow: DataFrame
    green: DataFrame
    fhv: DataFrame
    zones: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> TripSources:
        """Read the raw tables stored side by side in ``folder``."""
        folder = folder.rstrip("/")
        return cls.from_paths(
            spark,
            [f"{folder}/{n}" for n in YELLOW_FILES],
            [f"{folder}/{n}" for n in GREEN_FILES],
            [f"{folder}/{n}" for n in FHV_FILES],
            f"{folder}/{ZONE_FILE}",
        )

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        yellow: Sequence[str] | str,
        green: Sequence[str] | str,
        fhv: Sequence[str] | str,
        zones: str,
    ) -> TripSources:
        """Read the feeds from explicit file lists, folders or globs.

        Opening a source lists its files and reads their footers on the
        driver; the four sources are opened concurrently.
        """
        with ThreadPoolExecutor(max_workers=4) as pool:
            futures = {
                "yellow": pool.submit(read_yellow, spark, yellow),
                "green": pool.submit(read_green, spark, green),
                "fhv": pool.submit(read_fhv, spark, fhv),
                "zones": pool.submit(read_zones, spark, zones),
            }
            return cls(**{name: f.result() for name, f in futures.items()})
