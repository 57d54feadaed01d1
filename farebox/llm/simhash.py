"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether most word shingles of the text
have that bit set in their hash, so similar texts get fingerprints that differ
in few bits.  To find all pairs within ``distance`` bits without comparing every
pair, the 64 bits are cut into ``distance + 3`` blocks: two fingerprints within
the distance agree on at least three whole blocks.  Fingerprints therefore meet
once for every choice of three blocks, keyed by some 27 agreeing bits, and only
then is the Hamming distance checked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.tables import read_table, stored

BITS = 64
SHARED_BLOCKS = 3
FULL = 2048  # members from which a bucket is dealt again by more blocks
SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of one text over shingles of ``words`` words, ASCII letters lower-cased.

    A text with fewer words is one shingle; a text without words (or NULL) gives 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    starts = list(accumulate((len(t) + 1 for t in tokens), initial=0))
    span = min(words, len(tokens))
    shingles = map(joined.__getitem__, map(slice, starts, (end - 1 for end in starts[span:])))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):  # bounds the memory of a very long text
        part = hashes[at : at + 65_536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhashes(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def _block_masks(distance: int, shared: int = SHARED_BLOCKS) -> list[int]:
    """Masks of every choice of ``shared`` blocks out of ``distance`` more, as signed 64-bit integers."""
    blocks = distance + shared
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    single = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in map(sum, combinations(single, shared))]


def _spanning_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the members of one bucket wherever a chain of close pairs does.

    Walks outwards from one member at a time and compares it only with members
    not reached yet, so a bucket of n close fingerprints yields n - 1 links after
    few comparisons instead of all its pairs.
    """
    links, rest = [], members  # signed 64-bit integers, whose bits only count once read as unsigned
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count((rest ^ frontier.pop()).view(np.uint64)) <= distance
            if near.any():
                links += [(int(root), int(x)) for x in rest[near]]
                frontier += list(rest[near])
                rest = rest[~near]
    return links


def _bucket_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """:func:`_spanning_links` of a bucket of any size.

    A full bucket may hold many fingerprints that are far apart.  It is dealt again by twice as many shared
    blocks, which close pairs agree on as well, so its members are not all compared with each other.
    """
    if len(members) <= FULL:
        return _spanning_links(members, distance)
    links: set[tuple[int, int]] = set()
    for mask in _block_masks(distance, 2 * SHARED_BLOCKS):
        bits = members & np.int64(mask)
        order = np.argsort(bits, kind="stable")
        cuts = np.flatnonzero(np.diff(bits[order])) + 1
        for first, last in zip(np.r_[0, cuts], np.r_[cuts, len(order)]):
            if last - first > 1:
                links.update(_spanning_links(members[order[first:last]], distance))
    return list(links)


def close_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all ``fingerprint`` values within ``distance`` bits of each other.

    Works on distinct fingerprints, so copies cost nothing.  Chains of links
    connect exactly the fingerprints that chains of close pairs connect.
    """
    fingerprint_ = F.col("fingerprint")
    keys = [fingerprint_.bitwiseAND(F.lit(m).cast("long")) for m in _block_masks(distance)]
    dealt = prints.select("fingerprint").distinct().select("fingerprint", F.posexplode(F.array(*keys)).alias("choice", "bits"))
    buckets = dealt.repartition("choice", "bits").sortWithinPartitions("choice", "bits")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(parts: list[np.ndarray]) -> list[tuple[int, int]]:
            return _bucket_links(np.concatenate(parts), distance)

        held: list[np.ndarray] = []
        held_key = None
        for batch in batches:
            value, choice, bits = (batch.column(i).to_numpy() for i in range(3))
            cuts = np.flatnonzero((choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(value)]
            found = []
            if held_key != (choice[0], bits[0]):
                found += links_of(held) if held else []
                held = []
            if len(starts) > 1:  # the first bucket ends here; the last may go on in the next batch
                found += links_of([*held, value[: ends[0]]])
                held = []
                for at in np.flatnonzero(ends[1:-1] - starts[1:-1] > 1) + 1:
                    found += _bucket_links(value[starts[at] : ends[at]], distance)
            held.append(value[starts[-1] :])
            held_key = (choice[-1], bits[-1])
            if found:
                a, b = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        found = links_of(held) if held else []
        if found:
            a, b = np.array(found, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return buckets.mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included.  Texts without words (NULL included) share the fingerprint 0 and
    link like any other.  Rows with a repeated ``doc_id`` each get a row; a NULL
    ``doc_id`` never names a component unless all its members lack one.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    prints = stored(simhashes(docs, words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = connected_components(close_links(prints, distance))
    labelled = classes.join(nodes, F.col("fingerprint") == F.col("node"), "left")
    labelled = labelled.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one row of each group stays.

    That is the one with the smallest ``doc_id``; a row without one stays only if its whole
    group has none.  Rows are told apart by a number of their own, as ids may repeat.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    groups = near_duplicate_groups(numbered.select(F.col("row").alias("doc_id"), "doc.text"), words, distance)
    id_ = F.col("doc.doc_id").cast("long")
    members = stored(groups.withColumnRenamed("doc_id", "row").join(numbered.select("row", id_.alias("id")), "row"), "group-members")
    first = stored(members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("first")), "first-members")
    gone = members.join(first, "component_id").where("row <> first").select("row")
    return numbered.join(gone, "row", "left_anti").select("doc.*")


def hex_digits(bits: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the corpus: shingles of four words, at most four differing bits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), words=4, distance=4)
    return groups.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
