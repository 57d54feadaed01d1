"""Spelling variants of a corpus: words that differ by one letter, gathered under the commonest form.

Every word is edited in all ways that give a shorter word or one of the same length, and each
edit is looked up in blocked Bloom filters of the vocabulary.  The filters are sharded by word length, so an
edit asks one shard only.  Edits that a filter knows are shuffled to an exact join with the vocabulary,
which removes its false positives.  As closeness is mutual, longer neighbours are found from their side.

Letters are those of Latin-1, so a word is a row of bytes, and the hash of an edited word follows from that
of the word without building it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = r"[a-zÀ-ÿ]+"
LETTERS = np.array([*map(ord, LOWER), *range(0xC0, 0x100)], np.uint64)

LONGEST_SHARD = 64  # all longer words share a shard
WORDS_PER_BLOCK = 3  # words for each 64 bits of a filter, at most
MAX_BLOCKS = 1 << 21  # 16 MB: the largest broadcast; larger vocabularies are searched in several passes
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_BITS = (58, 52, 46, 40)  # where a hash names the bits that its word sets in a block


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``word`` for every run of Latin letters in ``text``, A-Z lower-cased; NULL texts have none."""
    text = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word``, ``n`` for each ``word`` that is long and common enough; NULL is no word."""
    return words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(length - 1, _BASE, np.uint64)], dtype=np.uint64)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and letters (one row a word) of the words of each length, in bounded portions."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for length, places in groupby(order, key=lambda i: len(words[i])):
        places = np.array(list(places))
        step = max(1, (1 << 20) // (length + len(LETTERS)))
        for at in range(0, len(places), step):
            some = places[at : at + step]
            joined = "".join([words[i] for i in some]).encode("latin-1")
            yield some, np.frombuffer(joined, np.uint8).reshape(-1, length)


def _hashes(words: list[str]) -> np.ndarray:
    out = np.zeros(len(words), np.uint64)
    for places, letters in _by_length(words):
        out[places] = _mixed((letters * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64))
    return out


def _edits(letters: np.ndarray, known: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """Row and text of each edit that ``known`` (shard length, hashes) takes for a word.

    Edits drop a letter or put a greater one in its place; ``letters`` holds words of one length.
    """
    count, length = letters.shape
    powers = _powers(length)
    terms = letters * powers
    total = terms.sum(axis=1, dtype=np.uint64)
    before = np.zeros(count, np.uint64)
    for at in range(length):
        here = letters[:, at]
        shorter = before + (total - before - terms[:, at]) * _INVERSE
        fresh = here != letters[:, at - 1] if at else np.ones(count, bool)  # of equal neighbours one is enough
        for row in np.flatnonzero(fresh & known(length - 1, _mixed(shorter))):
            yield row, letters[row, :at].tobytes() + letters[row, at + 1 :].tobytes()
        replaced = (total - terms[:, at])[:, None] + LETTERS * powers[at]
        rows, chosen = np.nonzero((LETTERS > here[:, None]) & known(length, _mixed(replaced)))
        for row, letter in zip(rows, chosen):
            yield row, letters[row, :at].tobytes() + bytes([LETTERS[letter]]) + letters[row, at + 1 :].tobytes()
        before += terms[:, at]


def _shard(length: Column) -> Column:
    return F.least(length, F.lit(LONGEST_SHARD))


def _passes(counts: dict[int, int]) -> Iterator[dict[int, tuple[int, int, int]]]:
    """Deal the filters into passes of at most ``MAX_BLOCKS`` blocks: shard -> its blocks, and the first and last of the pass."""
    now, room = {}, MAX_BLOCKS
    for shard, words in sorted(counts.items()):
        blocks = 1 << max(0, -(-words // WORDS_PER_BLOCK) - 1).bit_length()
        first = 0
        while first < blocks:
            if not room:
                yield now
                now, room = {}, MAX_BLOCKS
            last = min(blocks, first + room)
            now[shard] = (blocks, first, last)
            room -= last - first
            first = last
    if now:
        yield now


def _filters(words: DataFrame, parts: dict[int, tuple[int, int, int]]) -> dict[int, tuple[int, int, np.ndarray]]:
    """The filter blocks of one pass: shard -> all its blocks, the first one held, and the bits."""
    sizes = F.create_map(*[F.lit(x) for shard, part in parts.items() for x in (shard, F.array(*map(F.lit, part)))])
    part = sizes[F.col("shard")]
    block = F.col("hash").bitwiseAND(part[0] - 1)
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {at}) & 63 as int))") for at in _BITS]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])
    set_ = words.where(F.col("shard").isin(*parts)).select("shard", block.alias("block"), mask.alias("mask"), part.alias("part"))
    set_ = set_.where((F.col("block") >= F.col("part")[1]) & (F.col("block") < F.col("part")[2]))
    rows = set_.groupBy("shard", "block").agg(F.bit_or("mask").alias("mask")).toArrow()
    shard, at, mask = (rows[c].to_numpy() for c in ("shard", "block", "mask"))
    found = {}
    for s, (blocks, first, last) in parts.items():
        bits = np.zeros(last - first, np.uint64)
        mine = shard == s
        bits[at[mine] - first] = mask[mine].view(np.uint64)
        found[s] = (blocks, first, bits)
    return found


def _candidates(words: DataFrame, parts: dict[int, tuple[int, int, int]]) -> DataFrame:
    """``word``, ``n``, ``near``: edits of words that the filters of one pass take for words."""
    shared = words.sparkSession.sparkContext.broadcast(_filters(words, parts))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value

        def known(length: int, hashes: np.ndarray) -> np.ndarray:
            if (shard := min(length, LONGEST_SHARD)) not in filters:
                return np.zeros(hashes.shape, bool)
            blocks, first, bits = filters[shard]
            block = (hashes & np.uint64(blocks - 1)) - np.uint64(first)  # wraps round below the first
            held = block < len(bits)
            found = bits[np.where(held, block, 0)]
            for at in _BITS:
                held &= (found >> (hashes >> np.uint64(at) & np.uint64(63)) & np.uint64(1)).astype(bool)
            return held

        for batch in batches:
            texts = batch.column(0).to_pylist()
            for places, letters in _by_length(texts):
                found = list(_edits(letters, known))
                if found:
                    rows = pa.array(places[[row for row, _ in found]])
                    near = pa.array([edit.decode("latin-1") for _, edit in found])
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), near], ["word", "n", "near"])

    asked = sorted({*parts, *(s + 1 for s in parts)})
    return words.where(F.col("shard").isin(*asked)).select("word", "n").mapInArrow(run, "word string, n long, near string")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n``: all pairs of ``words`` (``word``, ``n``) that one inserted,
    deleted or replaced letter tells apart, from either side.

    Words hold Latin letters only and appear once each.  A very large vocabulary is searched in several
    passes, each with the filters of a part of it, so what is broadcast stays bounded.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pa.array(_hashes(batch.column(0).to_pylist()).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, hashes], ["word", "n", "shard", "hash"])

    lengths = words.select("word", F.col("n").cast("long"), _shard(F.char_length("word")).alias("shard"))
    words = stored(lengths.mapInArrow(run, "word string, n long, shard int, hash long"), "vocabulary")
    counts = {r["shard"]: r["count"] for r in words.groupBy("shard").count().collect()}  # at most 64 rows
    found = words.select("word", "n", F.col("word").alias("near")).limit(0)
    for parts in _passes(counts):
        found = found.union(_candidates(words, parts))
    exact = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    sides = [F.struct(*[F.col(c).alias(name) for c, name in zip(order, ("word", "n", "near", "near_n"))])
             for order in (("word", "n", "near", "near_n"), ("near", "near_n", "word", "n"))]
    return exact.select(F.inline(F.array(*sides)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: the end of the chain of forms that starts at each word of ``forms`` (``word``, ``form``).

    Every round doubles the steps taken.  A form is at least twice as common as its word, so chains are short.
    """
    steps = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not steps.where("moved").isEmpty():
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(onward, "root", "left")
        steps = stored(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return steps.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The form that each word of a vocabulary (``word``, ``n``) is probably a variant of.

    ``form`` is the commonest word one letter away (of equally common ones the first in code-point
    order) if it is at least ``times`` as common, else NULL, with its count ``form_n``; ``n_near`` counts the words one
    letter away; ``root`` is the end of the chain of forms, the word itself if it has none.  An
    empty vocabulary gives an empty result; other columns are ignored.
    """
    words = stored(words.select("word", F.col("n").cast("long")), "words")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    close = -F.col("best.col1") >= times * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(close, F.col("best.near")).alias("form"), F.when(close, -F.col("best.col1")).alias("form_n"),
    )
    variants = stored(joined, "variants")
    roots = _roots(variants.where("form IS NOT NULL"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among the words of a stored corpus."""
    return spelling_variants(vocabulary(words_of(read_table(spark, folder, "documents"))))
