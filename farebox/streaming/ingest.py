"""Keep the analytical table and daily counts current as raw trip files arrive.

Each raw table is a file stream over its own files, or over folders of part
files, read with that table's own physical schema and aligned to the feed layout, so files of different physical
types stream side by side.  The zone lookup is a static table joined to every
micro-batch.

* :func:`incremental_trip_ingest` appends each micro-batch's clean, enriched
  rows to the date-partitioned table through Spark's Parquet file sink, whose
  commit log makes every batch land exactly once: after a stop, the query
  resumes from its checkpoint and a batch that was cut short is rewritten, not
  duplicated.  Late rows simply land in their own date; nothing is cut off.
* :func:`stream_daily_volume` keeps one running count per (pickup date, trip
  type) in the state store (a few thousand keys per year, no watermark, so a
  late row still updates its date) and writes the small result table anew after
  every micro-batch, next to the last one, so readers always find a whole one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.operators.cleaning import DAY_SECONDS, clean_trips
from farebox.operators.conform import unify_trips
from farebox.operators.enrich import add_calendar, enrich
from farebox.schemas import ANALYTICAL_NAMES, FHV_SCHEMA, GREEN_SCHEMA, YELLOW_SCHEMA
from farebox.sources.feeds import FHV_FILES, GREEN_FILES, YELLOW_FILES, ZONE_FILE, align_to_layout, read_zones
from farebox.sources.tables import PARTITION_COLUMN, read_analytics


# How much one micro-batch reads of each table.
BATCH_BYTES = 64 << 30
# Reading tasks (of some 128 MB each) whose rows of one date go to the same writer.
READERS_PER_WRITER = 8


def stream_files(
    spark: SparkSession, folder: str, pattern: str, layout, max_bytes_per_trigger: int | None = BATCH_BYTES
) -> DataFrame:
    """A file stream of what matches ``pattern`` in ``folder``: Parquet files or folders of them.

    The stream's schema is the physical schema of the files already there;
    rows are aligned to ``layout`` (names ignoring case, floats rounded into
    integral columns).
    """
    path = f"{folder}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return align_to_layout(reader.parquet(path), layout)


def table_file_pattern(file_name: str) -> str:
    """Glob matching ``<table>.parquet`` and ``<table>-<part>.parquet`` for a table file name."""
    stem = file_name[: -len(".parquet")] if file_name.endswith(".parquet") else file_name
    return "{" + f"{stem}.parquet,{stem}-*.parquet" + "}"


@dataclass(frozen=True)
class TripStreams:
    """Streaming counterparts of the three feeds, plus the static zone lookup."""

    yellow: DataFrame
    green: DataFrame
    fhv: DataFrame
    zones: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, max_bytes_per_trigger: int | None = BATCH_BYTES) -> TripStreams:
        """Stream the raw tables that land side by side in ``folder``.

        A table ``name`` may arrive as ``name.parquet`` or as several
        ``name-<part>.parquet`` (for example one per month), each a file or a folder.
        """
        folder = folder.rstrip("/")

        def feed(names, layout):
            parts = [
                stream_files(spark, folder, table_file_pattern(n), layout, max_bytes_per_trigger) for n in names
            ]
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out

        return cls(
            yellow=feed(YELLOW_FILES, YELLOW_SCHEMA),
            green=feed(GREEN_FILES, GREEN_SCHEMA),
            fhv=feed(FHV_FILES, FHV_SCHEMA),
            zones=read_zones(spark, f"{folder}/{ZONE_FILE}"),
        )


def start_trip_ingest(
    streams: TripStreams,
    table_path: str,
    checkpoint_path: str,
    year: int = 2025,
    max_seconds: int = DAY_SECONDS,
    available_now: bool = True,
    processing_time: str | None = None,
    readers_per_writer: int | None = READERS_PER_WRITER,
) -> StreamingQuery:
    """Start the ingest query; returns the running query.

    Within each micro-batch the rows are shuffled by (pickup date, bucket),
    a bucket for every ``readers_per_writer`` reading tasks, so the files per date
    grow with the size of the batch and stay few in a small one.  The
    bucket is deterministic, so a retried task sends its rows to the same
    place.  ``None`` skips the shuffle.
    """
    clean = clean_trips(unify_trips(streams.yellow, streams.green, streams.fhv), year, max_seconds)
    rows = enrich(clean, streams.zones).select(*ANALYTICAL_NAMES)
    if readers_per_writer:
        bucket = F.floor(F.spark_partition_id() / readers_per_writer)
        rows = rows.repartition(F.col(PARTITION_COLUMN), bucket)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(PARTITION_COLUMN)
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def incremental_trip_ingest(
    streams: TripStreams, table_path: str, checkpoint_path: str, year: int = 2025
) -> DataFrame:
    """Process everything available, then return the analytical table as stored."""
    query = start_trip_ingest(streams, table_path, checkpoint_path, year)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_analytics(streams.zones.sparkSession, table_path)


def start_daily_volume(
    streams: TripStreams,
    result_path: str,
    checkpoint_path: str,
    year: int = 2025,
    max_seconds: int = DAY_SECONDS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the running count of clean trips per (pickup_date, trip_type).

    The zone lookup does not change which rows are clean, so it is not joined.
    """
    clean = clean_trips(unify_trips(streams.yellow, streams.green, streams.fhv), year, max_seconds)
    counts = add_calendar(clean).groupBy("pickup_date", "trip_type").agg(F.count(F.lit(1)).alias("trips"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def stream_daily_volume(streams: TripStreams, result_path: str, checkpoint_path: str, year: int = 2025) -> DataFrame:
    """Process everything available, then return pickup_date, trip_type, trips."""
    query = start_daily_volume(streams, result_path, checkpoint_path, year)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    spark = streams.zones.sparkSession
    batches = spark.read.parquet(result_path)
    latest = batches.where(F.col("batch") == batches.agg(F.max("batch")).first()[0])
    return latest.select("pickup_date", "trip_type", "trips").orderBy("pickup_date", "trip_type")
