"""Document fingerprints from closed syncmers.

A stretch of ``K`` characters is a closed syncmer when the smallest hash among its inner
stretches of ``S`` characters lies at its first or last place.  That depends on nothing but the
stretch itself, so texts that share a passage pick the same anchors in it wherever
it lies.  A fingerprint keeps a fixed share of the anchors, those with the smallest hashes, and
their positions, so it grows with the text and shows shared passages of long texts too;
two fingerprints are alike as far as their anchors agree and lie in the same order
of distance from each other.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.tables import read_table

S = 4
WINDOW = 8
K = S + WINDOW - 1
ANCHORS = 64  # kept of every text that has so many
BELOW = np.uint32(1 << 29)  # all anchors with hashes up to this are kept: an eighth
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> _SHIFT)


def _doubled(x: np.ndarray, times: int, join: np.ufunc) -> np.ndarray:
    """``join`` over every stretch of 2**times neighbours."""
    for step in range(times):
        x = join(x[: -(1 << step)], x[1 << step :])
    return x


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions (code points) of the closed syncmers of a text, in text order.

    Blanks of no character surround the text, so short texts have anchors as well; positions count them too.
    An empty text has no anchors.
    """
    if not text:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    points = np.pad(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), K - 1)
    inner = _mixed(points.astype(np.uint64) + np.uint64(1))
    for step in range(2):  # 4 = 2 ** 2 characters
        inner = inner[: -(1 << step)] * (_MIX + np.uint64(2 * step)) + inner[1 << step :]
    inner = _mixed(inner)
    smallest = _doubled(inner, 3, np.minimum)  # over 8 = 2 ** 3 inner stretches
    last = inner[WINDOW - 1 :]
    at = np.flatnonzero((smallest == inner[: len(last)]) | (smallest == last))
    return _mixed(inner[at] * _MIX + inner[at + S] + _mixed(last[at])), at


def fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The anchor hashes up to ``BELOW``, or the ``ANCHORS`` smallest if these are more, ascending, and their positions.

    An anchor that recurs counts each time, with a hash of its own for the second, third ...
    time, so that a repetitive text is judged by its length and not by its few words.
    """
    hashes, positions = anchors(text)
    order = np.argsort(hashes, kind="stable")
    hashes, positions = hashes[order], positions[order]
    place = np.arange(len(hashes))
    time = place - np.maximum.accumulate(np.where(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)], place, 0))
    hashes, first = np.unique((_mixed(hashes + time.astype(np.uint64) * _MIX) >> _SHIFT).astype(np.uint32), return_index=True)
    kept = _kept(hashes)
    return hashes[:kept], positions[first[:kept]]


def _kept(hashes: np.ndarray) -> int:
    """How many of these ascending hashes a fingerprint keeps."""
    return max(ANCHORS, int(np.searchsorted(hashes, BELOW, "right")))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """How much of two texts is shared, from 0 to 1, judged by their fingerprints.

    Of the smallest hashes of both together, the share found in both at matching
    positions: the shift between the texts is the one that most anchors agree on, and
    anchors count if they lie within ``K`` characters or a tenth of the distance
    of it.  Two empty texts are alike.
    """
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    union = np.union1d(a[0], b[0])
    union = union[: _kept(union)]
    shared, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared, in_a, in_b = (x[: np.searchsorted(shared, union[-1], "right")] for x in (shared, in_a, in_b))
    if not len(shared):
        return 0.0
    shift = b[1][in_b] - a[1][in_a]
    ascending = np.sort(shift)
    agreeing = np.searchsorted(ascending, ascending + K, "right") - np.arange(len(shift))
    most = int(np.argmax(agreeing))
    near = np.abs(shift - ascending[most + agreeing[most] // 2]) <= np.maximum(K, a[1][in_a] / 10)
    return float(near.sum() / len(union))


def written(print_: tuple[np.ndarray, np.ndarray]) -> str:
    """A fingerprint as text: its hashes and its positions in the order of the text, each part in base64.

    Positions are steps of a byte; 255 stands for a step that goes on in the next byte.
    """
    order = np.argsort(print_[1], kind="stable")
    steps = np.diff(print_[1][order], prepend=0)
    times = steps // 255 + 1
    data = np.full(times.sum(), 255, np.uint8)
    data[np.cumsum(times) - 1] = steps % 255
    return ".".join(base64.b64encode(x.tobytes()).decode().rstrip("=") for x in (print_[0][order].astype("<u4"), data))


def read(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint that :func:`written` has turned into ``text``."""
    hashes, steps = (base64.b64decode(part + "=" * (-len(part) % 4)) for part in text.split("."))
    steps = np.frombuffer(steps, np.uint8).astype(np.int64)
    hashes, positions = np.frombuffer(hashes, "<u4"), np.cumsum(steps)[steps < 255]
    order = np.argsort(hashes)
    return hashes[order], positions[order]


def compare_texts(docs: DataFrame, others: Sequence[str]) -> DataFrame:
    """Fingerprints of the column ``text`` and of the text columns ``others``, and how like each of these is to ``text``.

    Adds ``fingerprint`` and, for each other column, ``<name>_fingerprint`` and ``near_<name>`` (0 to 1), in place of
    the texts.  NULL counts as an empty text, which is like other empty texts only; every row stays, and remaining columns pass through.
    """
    texts = ["text", *others]
    kept = [c for c in docs.columns if c not in texts]
    added = ["fingerprint", *[f"{c}_fingerprint" for c in others], *[f"near_{c}" for c in others]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = []
                for row in zip(*batch.columns[len(kept) :]):
                    own, *its = [fingerprint(t.as_py() or "") for t in row]
                    rows.append((*map(written, [own, *its]), *[likeness(own, x) for x in its]))
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *map(pa.array, zip(*rows))], [*kept, *added])

    schema = T.StructType([docs.schema[c] for c in kept])
    for name in added:
        schema = schema.add(name, T.DoubleType() if name.startswith("near_") else T.StringType())
    return docs.select(*kept, *[F.col(c).cast("string") for c in texts]).mapInArrow(run, schema)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as text) of every row; a NULL text counts as empty, and an empty table gives an empty result."""
    return compare_texts(docs.select(F.col("doc_id").cast("long"), "text"), [])


def corpus_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document of a stored corpus."""
    return fingerprints(read_table(spark, folder, "documents"))
