"""Exact nearest neighbours of binary codes by Hamming distance.

Codes are cut into segments of about as many bits as it takes to number all codes, so that a lookup meets few of
them at any size.  Each segment has an index of its own.  A search looks up the
query's segments, then all values one bit away, then two, and so on.  Once every
segment has been searched up to radius r, no code within ``segments * (r + 1) - 1``
bits can have been missed, so a query is done when its k-th neighbour is that close.

Spark deals the codes to blocks and brings every query to each of them.  A task indexes one block and searches it for
a share of the queries; the nearest of all blocks are merged per query.
"""

from __future__ import annotations

from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, stored

NARROWEST, WIDEST = 8, 20  # bits of a segment
BLOCK_CODES = 200_000  # codes that one task indexes
BLOCK_QUERIES = 50_000  # queries that one task answers
LOOKUP_COST = 100  # codes that are compared in a row in the time of one lookup


def segment_width(codes: int) -> int:
    """The bits of a segment for a table of so many codes."""
    return min(max(codes.bit_length(), NARROWEST), WIDEST)


def sign_codes(vectors: DataFrame, dimensions: int, width: int) -> DataFrame:
    """``vec_id`` and ``code``: the signs of ``embedding`` in segments of ``width`` bits.

    A bit is set where the value is positive (NULL and NaN are not), and unset beyond the end of
    a shorter vector.  Rows without an id or without any values have no code and drop out.
    """
    value = F.col("embedding")

    def segment(start: int) -> Column:
        bits = [F.when((F.get(value, F.lit(i)) > 0) & ~F.isnan(F.get(value, F.lit(i))), 1 << (i - start)).otherwise(0) for i in range(start, min(start + width, dimensions))]
        return sum(bits[1:], bits[0])

    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
    return usable.select("vec_id", F.array(*[segment(i) for i in range(0, dimensions, width)]).alias("code"))


@cache
def _flips(width: int, radius: int) -> np.ndarray:
    """All values of ``width`` bits of which ``radius`` are set."""
    values = np.arange(1 << width)
    return values[np.bitwise_count(values) == radius]


def _matrix(codes: pa.ChunkedArray) -> np.ndarray:
    """Codes as rows of segments."""
    flat = codes.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(codes), -1)


def _packed(codes: np.ndarray, width: int) -> np.ndarray:
    """Codes as columns of 64-bit words, each holding as many segments as fit."""
    fit = 64 // width
    wide = codes.astype(np.uint64)
    words = [sum(wide[:, j] << np.uint64((j - i) * width) for j in range(i, min(i + fit, wide.shape[1]))) for i in range(0, wide.shape[1], fit)]
    return np.array(words)


class _Block:
    """The codes of one block with an index of each of their first ``segments`` segments."""

    def __init__(self, codes: np.ndarray, first_ids: np.ndarray, segments: int, width: int):
        self.words, self.first_ids, self.width = _packed(codes, width), first_ids, width
        self.orders = [np.argsort(codes[:, s], kind="stable") for s in range(segments)]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(codes[:, s], minlength=1 << width))]) for s in range(segments)]

    def _holding(self, segment: int, values: np.ndarray) -> np.ndarray:
        """The rows of the codes that have one of ``values`` in ``segment``."""
        first = self.starts[segment][values]
        counts = self.starts[segment][values + 1] - first
        ends = np.cumsum(counts)
        return self.orders[segment][np.repeat(first - ends + counts, counts) + np.arange(ends[-1])]

    def _distances(self, rows: np.ndarray | slice, words: np.ndarray) -> np.ndarray:
        first, *others = (np.bitwise_count(column[rows] ^ word) for column, word in zip(self.words, words, strict=True))
        return sum((d.astype(np.uint16) for d in others), first)

    def nearest(self, query: np.ndarray, words: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the ``wanted`` nearest codes; equal distances rank by the codes' first ids."""
        segments, size = len(self.orders), len(self.first_ids)
        rows, distances = np.empty(0, np.int64), np.empty(0, np.uint16)
        for radius in range(self.width + 1):
            lookups = segments * comb(self.width, radius)
            if lookups * (1 + size / (1 << self.width)) * LOOKUP_COST >= size:
                # The codes met so far bound the distance of the last one wanted.
                bound = np.sort(distances)[wanted - 1] if len(rows) >= wanted else np.inf
                every = self._distances(slice(None), words)
                rows = np.flatnonzero(every <= bound)
                distances = every[rows]
                break
            met = np.concatenate([self._holding(s, query[s] ^ _flips(self.width, radius)) for s in range(segments)])
            rows, first = np.unique(np.concatenate([rows, met]), return_index=True)
            distances = np.concatenate([distances, self._distances(met, words)])[first]
            if np.count_nonzero(distances <= segments * (radius + 1) - 1) >= wanted:
                break
        best = np.lexsort([self.first_ids[rows], distances])[:wanted]
        return rows[best], distances[best]


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int, segments: int, width: int) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for each row of ``queries`` (both ``vec_id``, ``code`` in
    segments of ``width`` bits).

    Only the first ``segments`` segments are looked up.  Further ones can only add to a distance, so
    the search stays exact, and segments that few vectors fill do not bring all codes together.

    Returns ``query_id``, ``rank``, ``vec_id``, ``distance``; equal distances rank by
    ``vec_id``, and a query is not its own neighbour.  Fewer than ``k`` rows come back
    only when there are no more.  Equal codes are searched once, and of equal codes only
    the first k + 1 ids can matter, so a very common vector costs no more than a rare one.
    Without queries or codes the result is empty.
    """
    wanted = k + 1  # the query itself may be among them
    by_id = Window.partitionBy("code").orderBy("vec_id")
    first_ids = codes.distinct().withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= wanted)
    members = stored(first_ids.groupBy("code").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "codes")
    asked = stored(queries.select(F.col("code").alias("query")).distinct(), "queries")
    blocks, shares = -(-members.count() // BLOCK_CODES) or 1, -(-asked.count() // BLOCK_QUERIES) or 1

    def dealt(code: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(code), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    indexed = members.select("code", F.col("ids")[0].alias("first_id"), dealt("code", blocks).alias("block"), every(shares).alias("share"))
    searched = asked.select("query", dealt("query", shares).alias("share"), every(blocks).alias("block"))

    def search(some_queries: pa.Table, some_codes: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        if some_queries.num_rows and some_codes.num_rows:
            block = _Block(_matrix(some_codes["code"]), some_codes["first_id"].to_numpy(), segments, width)
            wanted_codes = _matrix(some_queries["query"])
            found = [block.nearest(*q, wanted) for q in zip(wanted_codes, _packed(wanted_codes, width).T, strict=True)]
        rows = np.concatenate([r for r, _ in found] or [np.empty(0, np.int64)])
        asking = np.repeat(np.arange(len(found)), [len(r) for r, _ in found])
        distances = np.concatenate([d for _, d in found] or [np.empty(0, np.uint16)])
        columns = [some_queries["query"].take(pa.array(asking, pa.int64())), some_codes["code"].take(pa.array(rows)), pa.array(distances.astype(np.int32))]
        return pa.table(columns, ["query", "code", "distance"])

    deal = ["block", "share"]
    near = searched.groupBy(*deal).cogroup(indexed.groupBy(*deal)).applyInArrow(search, "query array<int>, code array<int>, distance int")
    # Merge joins: the tables grow with the corpus, and a broadcast would fill the driver.
    found = near.join(members.hint("merge"), "code").select("query", "distance", F.explode("ids").alias("vec_id"))
    nearer = Window.partitionBy("query").orderBy("distance", "vec_id")
    nearest = found.withColumn("n", F.row_number().over(nearer)).where(F.col("n") <= wanted).drop("n")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    named = queries.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query")).distinct()
    others = named.join(nearest.hint("merge"), "query").where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return others.select("query_id", "rank", "vec_id", "distance")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by sign code, of every vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    lengths = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("length")).count()
    longest, commonest = lengths.agg(F.max("length"), F.max_by("length", F.struct("count", "length"))).first()
    width = segment_width(vectors.count())
    dimensions, usual = longest or width, commonest or width
    codes = stored(sign_codes(vectors, dimensions, width), "sign-codes")
    # A last segment of few bits would meet too many codes.
    return nearest_codes(codes.where("vec_id % 100 = 0"), codes, k=10, segments=max(1, usual // width), width=width)
