"""A quality classifier over document statistics.

Every text is summed up by some twenty shares and means (letters, capitals, symbols,
repeated words and lines).  Random Fourier features of the scaled statistics turn
a Gaussian-kernel regression into a linear one, whose normal equations are sums
over the labelled rows: each partition adds up its own, and only those sums of a fixed
size meet.  An isotonic step function turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, stored

FEATURES = 256
FOLDS = 4
BLOCK = 32  # rows of a normal-equation matrix that are summed together

#: ASCII characters by kind; everything else that is printable counts as a symbol.
KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "blank": b" \t\r\x0b\f", "line": b"\n", "stop": b".,;:'\"-()?", "call": b"!", "pipe": b"|"}
_KIND = np.full(256, len(KINDS), np.uint8)
_KIND[128:] = len(KINDS) + 1
for _n, _chars in enumerate(KINDS.values()):
    _KIND[list(_chars)] = _n

STATISTICS = [*KINDS, "symbol", "other", "words", "word_length", "distinct_words", "top_word", "repeated_next", "capital_words", "symbol_ends", "lines", "distinct_lines", "empty"]


def statistics(text: str | None) -> list[float]:
    """The statistics of one text, most of them shares between 0 and 1; an empty or NULL text has its own flag."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * (len(STATISTICS) - 1) + [1.0]
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=len(KINDS) + 2) / len(data)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    n = len(words)
    lines = data.split(b"\n")
    return [
        *kinds.tolist(),
        np.log1p(n) / 10,
        min(len(data) / n, 40) / 10,
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(map(bytes.isupper, words)) / n,
        sum(w[-1] in b"!#$%&*|" for w in words) / n,
        np.log1p(len(lines)) / 10,
        len(set(lines)) / len(lines),
        0.0,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``, the statistics of every row's whole text, and nothing else of the row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, stats array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


@dataclass(frozen=True)
class Features:
    """Random Fourier features: cosines whose inner products approximate a Gaussian kernel."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, mean: np.ndarray, scale: np.ndarray, width: float, seed: int) -> Features:
        random = np.random.default_rng(seed)
        directions = random.normal(0, 1 / width, (len(mean), FEATURES - 1))
        return cls(mean, scale, directions, random.uniform(0, 2 * np.pi, FEATURES - 1))

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / (FEATURES - 1))
        return np.c_[waves, np.ones(len(stats))]


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; ``raw`` values map to probabilities by interpolation between ``steps``."""

    features: Features
    weights: np.ndarray
    raw: np.ndarray
    steps: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probabilities (0 to 1) that the texts with these statistics are of good quality."""
        if not len(stats):
            return np.zeros(0)
        return np.clip(np.interp(self.features(stats) @ self.weights, self.raw, self.steps), 0, 1)


def isotonic_steps(raw: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing function closest to the observed shares: pool neighbours that decrease.

    ``raw`` is ascending; ``good`` of ``count`` rows at each value have label 1.
    Returns the mean raw value and the share of each pool.
    """
    pools: list[list[float]] = []
    for value, g, n in zip(raw, good, count):
        pools.append([value * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total = np.array(pools)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


def _summed_equations(rows: DataFrame, features: Features) -> np.ndarray:
    """Per fold the matrix [X'X | X'y] over all rows (``stats``, ``label``, ``fold``)."""

    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES, FEATURES + 1))
        for batch in batches:
            x, y, fold = features(_matrix(batch.column(0))), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for f in range(FOLDS):
                mine = x[fold == f]
                sums[f] += mine.T @ np.c_[mine, y[fold == f]]
        yield from _blocks(sums.reshape(-1, BLOCK * (FEATURES + 1)))

    def of_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(part.as_py())
                sums[block] = sums[block] + values if block in sums else values
        for block, values in sums.items():
            yield from _blocks(values[None], block)

    schema = "block int, sums binary"
    parts = rows.select("stats", F.col("label").cast("double"), "fold").mapInArrow(of_partition, schema)
    summed = parts.repartition(F.col("block")).mapInArrow(of_block, schema).collect()  # FOLDS x 0.5 MB, whatever the input
    return np.stack([np.frombuffer(r["sums"]) for r in sorted(summed, key=lambda r: r["block"])]).reshape(FOLDS, FEATURES, FEATURES + 1)


def _blocks(sums: np.ndarray, first: int = 0) -> Iterator[pa.RecordBatch]:
    numbers = pa.array(range(first, first + len(sums)), pa.int32())
    yield pa.RecordBatch.from_arrays([numbers, pa.array([s.tobytes() for s in sums], pa.binary())], ["block", "sums"])


def fit_quality_model(stats: DataFrame, labels: DataFrame, width: float = 3.0, ridge: float = 1e-3, seed: int = 0) -> QualityModel:
    """Fit on the rows of ``stats`` (``doc_id``, ``stats``) that ``labels`` (``doc_id``, ``label`` 0 or 1) marks.

    All labelled rows count.  The calibration uses scores of folds that the scoring
    weights have not seen; those weights come from the same sums, less the fold's own.
    Rows whose id or label is NULL are left out.  Without any labelled row the
    model scores every text 1, so that nothing is rejected without evidence.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    rows = stored(stats.join(labels.where("label IS NOT NULL"), "doc_id").select("stats", "label", fold.alias("fold")), "labelled")
    sizes = [f(F.col("stats")[i]).alias(f"{name}{i}") for name, f in (("m", F.avg), ("s", F.stddev_pop)) for i in range(len(STATISTICS))]
    moments = np.array(rows.agg(*sizes).first(), dtype=float).reshape(2, -1)
    if np.isnan(moments).any():
        features = Features.draw(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), width, seed)
        return QualityModel(features, np.zeros(FEATURES), np.zeros(1), np.ones(1))
    features = Features.draw(moments[0], np.maximum(moments[1], 1e-3), width, seed)
    sums = _summed_equations(rows, features)

    def solve(total: np.ndarray) -> np.ndarray:
        n = max(total[-1, -2], 1.0)  # the last feature is constant
        return np.linalg.solve(total[:, :-1] + ridge * n * np.eye(FEATURES) / FEATURES, total[:, -1])

    unseen = np.stack([solve(sums.sum(axis=0) - sums[f]) for f in range(FOLDS)])

    def raw_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (features(_matrix(batch.column(0))) * unseen[batch.column(2).to_numpy()]).sum(axis=1)
            bins = np.round(np.clip(raw, -0.5, 1.5) * 1000).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], ["bin", "label"])

    scored = rows.select("stats", F.col("label").cast("double"), "fold").mapInArrow(raw_scores, "bin int, label double")
    bins = scored.groupBy("bin").agg(F.sum("label"), F.count("*")).orderBy("bin").collect()  # at most 2,001 rows
    raw, steps = isotonic_steps(*np.array(bins, dtype=float).T)
    return QualityModel(features, solve(sums.sum(axis=0)), raw / 1000, steps)


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``stats``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, all columns as they are."""
    text = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.array([statistics(t.as_py()) for t in batch.column(text)]).reshape(-1, len(STATISTICS))
            yield batch.filter(pa.array(model.score(stats) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def training_labels(labels: DataFrame, held_out: int | None = 0) -> DataFrame:
    """``doc_id`` and ``label`` of the quality labels, without those held out for testing."""
    rows = labels.select("doc_id", F.col("quality").alias("label"))
    return rows if held_out is None else rows.where(id_remainder("doc_id") != held_out)


def id_remainder(doc_id: str) -> F.Column:
    """crc32 of the id as text, modulo 5: a fixed fifth of all documents for each remainder."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and decision for every document of the corpus; a fifth of the labels is held out of the fit."""
    stats = stored(document_statistics(read_table(spark, folder, "documents")), "document-statistics")
    model = fit_quality_model(stats, training_labels(read_table(spark, folder, "labels")))
    scored = score_quality(stats, model)
    held_out = (id_remainder("doc_id") == 0).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
