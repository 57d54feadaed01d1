"""Scoring texts with a hierarchical Pitman-Yor language model.

Words are dishes and their occurrences customers.  Every word is also a restaurant, in which the
words right after it sit down at tables by the Chinese restaurant process, and every table is a customer
of the one parent restaurant that all contexts share.  Numbers of tables are drawn by Gibbs sampling and
averaged, which averages the predictive probabilities, as these are linear in them.

A text's log probability is a sum over its words and its pairs of neighbours: what a word
has as a dish of the parent restaurant and as a context that passes customers on to it, and what a
pair gains when training has seen it.  So one table of words and pairs scores all texts.  Only its most
frequent rows travel to every task; the others wait in buckets, to which texts send what they have of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import discard, read_table, stored

FREQUENT = 1_000_000  # words and pairs that are sent to every task: 24 MB
CHUNK = 1_000_000  # tokens that are counted at once
STRENGTH = 1.0
ROUNDS, SAMPLES = 2, 6
BLOCK = 1_000_000  # bytes of texts that are split into words at once
LONG = 64  # bytes; longer words are hashed one by one
END = 0  # the id of the token that ends every text, and of the context in which the next one starts
BUCKET = 1_000_000  # words and pairs of the model that one task looks up at once
TEXT_SUMS = np.dtype([("doc_id", np.int64), ("has_id", bool), ("n_tokens", np.int64), ("sums", np.float64, 3)])

_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all tokens of ``texts``, one text after the other, and where each text ends.

    Tokens are the words of a text, A-Z in lower case, and its end.  Words have even 64-bit hashes as ids.
    All words are hashed at once, eight bytes at a time; the few long ones have a library hash.
    """
    parts = [(text or "").encode().lower() for text in texts]
    joined = b" ".join([b"", *parts, b" " * 8])
    is_word = _IN_WORD[np.frombuffer(joined, np.uint8)]
    edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(joined) - 7, np.uint64, joined, strides=(1,))  # the eight bytes from each place on
    ids = lengths.astype(np.uint64)
    left = np.flatnonzero(lengths <= LONG)
    for at in range(0, LONG, 8):
        rest = lengths[left] - at
        left, rest = left[rest > 0], rest[rest > 0]
        unused = np.uint64(8) * (8 - np.minimum(rest, 8)).astype(np.uint64)
        ids[left] = _mix(ids[left], eights[starts[left] + at] << unused)
    for i in np.flatnonzero(lengths > LONG):
        ids[i] = xxhash.xxh64_intdigest(joined[starts[i] : starts[i] + lengths[i]])
    text_ends = np.cumsum([len(part) + 1 for part in parts])
    words_before = np.searchsorted(starts, text_ends)
    return np.insert(ids.view(np.int64) & ~1, words_before, END), words_before + np.arange(1, len(parts) + 1)


def token_ids(text: str | None) -> np.ndarray:
    """Ids of the tokens of one text."""
    return tokens_of([text])[0]


def before(ids: np.ndarray) -> np.ndarray:
    """The context of each token: the token before it, or ``END`` at the start of a text."""
    return np.r_[END, ids[:-1]]


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of 64-bit numbers."""
    x = (a ^ np.uint64(0x5851F42D4C957F2D)) * np.uint64(0x9E3779B97F4A7C15)
    x = ((x ^ (x >> np.uint64(32))) + b) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pair_ids(previous: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Ids of pairs of neighbours: odd 64-bit hashes."""
    return _mix(previous.view(np.uint64), ids.view(np.uint64)).view(np.int64) | 1


def text_blocks(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks whose texts have about ``BLOCK`` bytes, or a single longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, done + BLOCK, "right")))
            yield batch.slice(at, to - at)
            at = to


def _batch(names: str, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names.split())


def _buckets(docs: DataFrame) -> int:
    """How many buckets the pairs of ``docs`` fill, at about six bytes of text a token."""
    return (docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0) // (6 * BUCKET) + 1


def _counted(docs: DataFrame, buckets: int) -> DataFrame:
    """All pairs of neighbours, counted: one row per bucket.

    A row has its ``words``, ascending; its ``pairs``, each as the place of the first word times the number of words plus
    the place of the second; how often each pair occurs (``n``) and at how many tables these customers sit (``t``).
    ``once`` and ``twice`` say how many pairs occur so often.  Tasks count stretches of ``CHUNK`` tokens before they send them.
    """

    def count(parts: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        previous = before(ids)
        pairs = pair_ids(previous, ids).view(np.uint64)
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=np.uint64(0)))  # ids of pairs are odd, so never 0
        previous, word, n = previous.view(np.uint64)[order[first]], ids[order[first]], np.diff(first, append=len(ids))
        rows = []
        for bucket, part in _dealt(pairs[first], buckets):
            by_previous = np.argsort(previous[part])
            rows.append((bucket, _packed(previous[part][by_previous]), *(c[part][by_previous].tobytes() for c in (word, n))))
        return _batch("bucket previous word n", rows)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for block in text_blocks(batches, 0):
            held.append(tokens_of(block.column(0).to_pylist())[0])
            if sum(map(len, held)) >= CHUNK:
                yield count(held)
                held = []
        if held:
            yield count(held)

    def merge(rows: pa.Table) -> pa.Table:
        previous = np.concatenate([_unpacked(p) for p in rows["previous"].to_pylist()])
        word, n = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("word", np.uint64), ("n", np.int64)))
        words, place = np.unique(np.r_[previous, word], return_inverse=True)
        pairs = place[: len(n)] * len(words) + place[len(n) :]
        order = np.argsort(pairs)
        first = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        n = np.add.reduceat(n[order], first)
        pairs = _packed(pairs[order[first]].astype(np.uint64))
        row = rows["bucket"][0].as_py(), _packed(words), pairs, n.tobytes(), np.ones(len(n)).tobytes(), int(sum(n == 1)), int(sum(n == 2))
        return pa.Table.from_batches([_batch("bucket words pairs n t once twice", [row])])

    parts = docs.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, previous binary, word binary, n binary")
    schema = "bucket long, words binary, pairs binary, n binary, t binary, once long, twice long"
    return parts.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(merge, schema)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Draw the number of tables at which the ``customers`` of each dish sit.

    Customer i + 1 opens another table with probability a / (i - discount * tables + a), where
    a is ``new_table``, the weight of a new table with this dish.  The first sixteen arrive one by one,
    later ones in groups of a sixteenth of those seated, within which the chance is taken as constant.
    """
    tables = np.ones(len(customers))
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = max(1, seated // 16)
        arriving = np.minimum(customers[active] - seated, group).astype(np.int64)
        a = new_table[active]
        chance = a / (seated - discount * tables[active] + a)
        tables[active] += random.binomial(arriving, np.clip(chance, 0, 1))
        seated += group
        active = active[customers[active] > seated]
    return tables


@dataclass(frozen=True)
class Restaurants:
    """Totals of the model: customers and tables of all contexts, distinct words and both discounts."""

    customers: int
    tables: float
    words: int
    discount: float
    parent_discount: float

    @property
    def unknown(self) -> float:
        """The probability in the parent restaurant of any word that training has not seen."""
        return (STRENGTH + self.parent_discount * self.words) / (STRENGTH + self.tables)

    def new_table(self, served: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The weight of a new table in contexts with so many ``tables``, with a dish ``served`` at so many in all."""
        return (STRENGTH + self.discount * tables) * (served - self.parent_discount) / (STRENGTH + self.tables)


def _discount(once: float | None, twice: float | None) -> float:
    """The discount estimated from how many counts are one and how many are two."""
    once, twice = once or 0, twice or 0
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def _totals(words: DataFrame, discount: float) -> Restaurants:
    once, twice = F.sum((F.col("served") < 1.5).cast("long")), F.sum(F.col("served").between(1.5, 2.5).cast("long"))
    customers, tables, n, *few = words.agg(F.sum("n"), F.sum("served"), F.count("*"), once, twice).first()
    return Restaurants(customers or 0, tables or 0.0, n, discount, _discount(*few))


def _most_frequent(table: DataFrame, rows: int) -> tuple[Column, int]:
    """A condition for the most frequent rows of ``table``, at most ``rows`` by a small histogram of ``n``; and its size."""
    step = F.floor(F.log2("n") * 16).cast("int")
    sizes = table.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # at most 1,024 rows
    total, least = 0, None
    for r in sizes:
        total += r["count"]
        if total <= rows:
            least = r["step"]
    return F.lit(False) if least is None else step >= least, total


def _served(pairs: DataFrame, buckets: int) -> DataFrame:
    """What the words have in all buckets of ``pairs`` together.

    Every bucket sends its sums to where a word's sums meet, and gets the totals of the same words back, in the same order:
    rows with its ``bucket``, the ``part`` of its words and, as ``sums``, the tables that serve each word and those that each
    has as a context.  Rows without a ``bucket`` have all ``words`` of a part, and as ``sums`` also their occurrences.
    """

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words, context, dish, n, t = _opened(row)
            sums = np.stack([np.bincount(by, weights, len(words)) for by, weights in ((dish, n), (dish, t), (context, t))])
            rows = [(part, row["bucket"], _packed(words[at]), sums[:, at].tobytes()) for part, at in _dealt(words, buckets)]
            yield _batch("part bucket words sums", rows)

    def add_up(rows: pa.Table) -> pa.Table:
        part, senders = rows["part"][0].as_py(), rows["bucket"].to_pylist()
        sent = [_unpacked(w) for w in rows["words"].to_pylist()]
        words, place = np.unique(np.concatenate(sent), return_inverse=True)
        sums = np.concatenate([np.frombuffer(s).reshape(3, -1) for s in rows["sums"].to_pylist()], axis=1)
        totals = np.stack([np.bincount(place, s) for s in sums])
        places = np.split(place, np.cumsum(list(map(len, sent)))[:-1])
        replies = [(part, sender, None, totals[1:, at].tobytes()) for sender, at in zip(senders, places)]
        return pa.Table.from_batches([_batch("part bucket words sums", [(part, None, _packed(words), totals.tobytes()), *replies])])

    schema = "part long, bucket long, words binary, sums binary"
    sent = pairs.select("bucket", "words", "pairs", "n", "t").mapInArrow(send, schema)
    return sent.repartition(buckets, "part").groupBy("part").applyInArrow(add_up, schema)


def _words(totals: DataFrame) -> DataFrame:
    """One row per word: ``word``, its occurrences ``n``, the tables that it is ``served`` at and its ``tables`` as a context."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            n, served, tables = np.frombuffer(row["sums"]).reshape(3, -1)
            columns = _unpacked(row["words"]).view(np.int64), n.astype(np.int64), served, tables
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["word", "n", "served", "tables"])

    return totals.where("bucket is null").select("words", "sums").mapInArrow(run, "word long, n long, served double, tables double")


def _opened(row: dict) -> tuple[np.ndarray, ...]:
    """The words of a bucket; the places of both words of each pair among them; and the ``n`` and ``t`` of each pair."""
    words = _unpacked(row["words"])
    context, dish = np.divmod(_unpacked(row["pairs"]).view(np.int64), len(words))
    return words, context, dish, np.frombuffer(row["n"], np.int64), np.frombuffer(row["t"])


def _with_totals(pairs: DataFrame, totals: DataFrame, buckets: int, run: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """What ``run`` makes of each bucket of pairs, given the tables that serve its words and those that they have as contexts."""

    def meet(pairs: pa.Table, totals: pa.Table) -> pa.Table:
        sums = [np.frombuffer(s).reshape(2, -1) for s in totals.sort_by("part")["sums"].to_pylist()]
        return pa.Table.from_batches([run(pairs.to_pylist()[0], *np.concatenate(sums, axis=1))])

    replies = totals.where("bucket is not null").select("part", "bucket", "sums")
    of_bucket = [table.repartition(buckets, "bucket").groupBy("bucket") for table in (pairs, replies)]
    return of_bucket[0].cogroup(of_bucket[1]).applyInArrow(meet, schema)


def _seated(pairs: DataFrame, totals: DataFrame, house: Restaurants, buckets: int, seed: int) -> DataFrame:
    """``pairs`` with the average number of tables over several seatings."""

    def run(row: dict, served: np.ndarray, tables: np.ndarray) -> pa.RecordBatch:
        _, context, dish, n, t = _opened(row)
        repeated = np.flatnonzero(n > 1)  # only these can have more than one table
        random = np.random.default_rng([seed, row["bucket"]])
        new_table = house.new_table(served[dish[repeated]], tables[context[repeated]])
        t = t.copy()
        t[repeated] = sum(seat(n[repeated], new_table, house.discount, random) for _ in range(SAMPLES)) / SAMPLES
        return _batch("bucket words pairs n t", [(row["bucket"], row["words"], row["pairs"], row["n"], t.tobytes())])

    pairs = pairs.select("bucket", "words", "pairs", "n", "t")
    return _with_totals(pairs, totals, buckets, run, "bucket long, words binary, pairs binary, n binary, t binary")


def _gains(pairs: DataFrame, totals: DataFrame, house: Restaurants, buckets: int) -> DataFrame:
    """One row per pair: ``key``, ``n`` and ``gain``."""

    def run(row: dict, served: np.ndarray, tables: np.ndarray) -> pa.RecordBatch:
        words, context, dish, n, t = _opened(row)
        gain = np.log10(1 + (n - house.discount * t) / house.new_table(served[dish], tables[context]))
        columns = pair_ids(words[context], words[dish]), n, gain.astype(np.float32)
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "n", "gain"])

    return _with_totals(pairs, totals, buckets, run, "key long, n long, gain float")


def fit(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, Restaurants]:
    """Seat all tokens of ``docs``; returns the words and pairs with their probabilities, and the totals.

    The table has ``key`` (the id of a word or a pair) and its count ``n``.  Words have ``parent``, their
    probability in the parent restaurant, and ``escape``, the probability that the dish after them comes
    from there.  Pairs have ``gain``, the log10 of how much likelier they are than by these two alone.
    """
    buckets = _buckets(docs)
    pairs = stored(_counted(docs, buckets), "pair-counts")
    discount = _discount(*pairs.agg(F.sum("once"), F.sum("twice")).first())
    totals = stored(_served(pairs, buckets), "words")
    house = _totals(_words(totals), discount)
    for round_ in range(ROUNDS):  # each round seats the contexts' customers given the parent restaurant of the last one
        last = pairs, totals
        pairs = stored(_seated(pairs, totals, house, buckets, seed + round_), "seated")
        totals = stored(_served(pairs, buckets), "words")
        discard(*last)
        house = _totals(_words(totals), discount)

    parent = (F.col("served") - house.parent_discount) / (STRENGTH + house.tables)
    # Every token is a context as often as it is a dish, as the end of a text is the context of the next start.
    escape = (STRENGTH + discount * F.col("tables")) / (STRENGTH + F.col("n"))
    of_words = _words(totals).select(F.col("word").alias("key"), "n", parent.alias("parent"), escape.alias("escape"))
    model = stored(of_words.unionByName(_gains(pairs, totals, house, buckets), allowMissingColumns=True), "probabilities")
    discard(pairs, totals)
    return model, house


def _row(bucket: int, block: int, *data: bytes) -> pa.RecordBatch:
    columns = [pa.array([bucket]), pa.array([block]), *(pa.array([d], pa.binary()) for d in data)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "block", "keys", "extra", "more"])


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, equal places of all numbers side by side, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The buckets that ascending ``keys`` fall into, with the stretch of each."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    for first, last in pairwise([*np.flatnonzero(np.diff(bucket, prepend=-1)), len(keys)]):
        yield int(bucket[first]), slice(first, last)


def score(docs: DataFrame, model: DataFrame, house: Restaurants) -> DataFrame:
    """Scores of every row of ``docs`` under a fitted model.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word frequencies) and ``score``
    (log10 probability under the model).  In both, all words that training has not seen share one
    outcome.  An empty or NULL text is scored by its end alone.

    Words and pairs that are not among the most frequent are sent, sorted and packed per block of texts, to the
    bucket of the model that has them.  Each bucket returns one sum per text and not one row per word.
    """
    below = house.customers + 0.5 * (house.words + 1)
    is_word = F.col("key").bitwiseAND(F.lit(1)) == 0
    value = F.when(is_word, F.log10(F.col("parent") * F.col("escape"))).otherwise(F.col("gain").cast("double"))
    frequent, size = _most_frequent(model, FREQUENT)
    buckets = size // BUCKET + 1
    top = model.where(frequent).select("key", "n", value.alias("value")).toArrow()
    keys = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    broadcast = docs.sparkSession.sparkContext.broadcast((keys[order], *(top[c].to_numpy()[order] for c in ("n", "value"))))

    def sums(texts: np.ndarray, n_texts: int, keys: np.ndarray, n: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Per text: known words, base score and score of ``keys``; a key that training has not seen has n = 0."""
        word = keys & np.uint64(1) == 0
        base = np.where(word, np.log10((n + 0.5) / below), 0)
        return np.stack([np.bincount(texts, w, n_texts) for w in (word & (n > 0), base, value)], 1)

    def find(wanted: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return place, keys[place] == wanted if len(keys) else np.zeros(len(wanted), bool)

    def pack_model(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, value = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
        order = np.argsort(keys.view(np.uint64))
        keys, n, value = keys.view(np.uint64)[order], n[order], value[order]
        for bucket, part in _dealt(keys, buckets):
            words = n[part][keys[part] & np.uint64(1) == 0]
            yield _row(bucket, -1, _packed(keys[part]), words.tobytes(), value[part].tobytes())

    def send_model(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BUCKET:
                yield from pack_model(held)
                held = []
        if held:
            yield from pack_model(held)

    def send_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, value = broadcast.value
        for block in text_blocks(batches, 2):
            ids, ends = tokens_of(block.column(2).to_pylist())
            texts = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))
            wanted = np.r_[ids, pair_ids(before(ids), ids)].view(np.uint64)
            order = np.argsort(wanted)
            wanted, of_text = wanted[order], np.r_[texts, texts][order]
            place, found = find(wanted, known)
            place = place[found]
            own = np.zeros(len(ends), TEXT_SUMS)
            own["doc_id"], own["has_id"] = pc.fill_null(block.column(1), 0), pc.is_valid(block.column(1))
            own["n_tokens"] = np.diff(ends, prepend=0)
            own["sums"] = sums(of_text[found], len(ends), wanted[found], n[place], value[place])
            number = block.column(0)[0].as_py()
            yield _row(number % buckets, number, b"", b"", own.tobytes())
            wanted, of_text = wanted[~found], of_text[~found]
            for bucket, part in _dealt(wanted, buckets):
                yield _row(bucket, number, _packed(wanted[part]), of_text[part].tobytes(), b"")

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Within a bucket the rows of the model come first, then those of the texts one by one."""
        parts, current, table = [], None, None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["bucket"] != current:
                parts, current, table = [], row["bucket"], None
            if row["block"] < 0:
                parts.append(row)
                continue
            if not row["keys"]:
                yield _row(0, row["block"], b"", b"", row["more"])
                continue
            if table is None:
                keys = np.concatenate([np.empty(0, np.uint64), *(_unpacked(p["keys"]) for p in parts)])
                n = np.zeros(len(keys))
                n[keys & np.uint64(1) == 0] = np.frombuffer(b"".join(p["extra"] for p in parts), np.int64)
                value = np.frombuffer(b"".join(p["more"] for p in parts), np.float32)
                order = np.argsort(keys)
                table, parts = (keys[order], n[order], value[order]), []
            wanted, of_text = _unpacked(row["keys"]), np.frombuffer(row["extra"], np.int32)
            place, found = find(wanted, table[0])
            n = np.zeros(len(wanted))
            # What a word that training has not seen counts for; such a pair counts for nothing.
            value = np.where(wanted & np.uint64(1) == 0, math.log10(house.unknown), 0)
            n[found], value[found] = table[1][place[found]], table[2][place[found]]
            texts, of_text = np.unique(of_text, return_inverse=True)
            yield _row(0, row["block"], texts.tobytes(), sums(of_text, len(texts), wanted, n, value).tobytes(), b"")

    def add_up(block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        own = np.frombuffer(next(row["more"] for row in rows if row["more"]), TEXT_SUMS)
        total = own["sums"].copy()
        for row in rows:
            total[np.frombuffer(row["keys"], np.int32)] += np.frombuffer(row["extra"]).reshape(-1, 3)
        columns = pa.array(own["doc_id"], mask=~own["has_id"]), own["n_tokens"], total[:, 0].astype(np.int64), total[:, 1], total[:, 2]
        return pa.table(list(map(pa.array, columns)), ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    schema = "bucket long, block long, keys binary, extra binary, more binary"
    of_model = model.where(~frequent).select("key", "n", value.cast("float").alias("value")).mapInArrow(send_model, schema)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dealt = of_model.union(texts.mapInArrow(send_texts, schema)).repartitionById(buckets, F.col("bucket").cast("int"))
    found = dealt.sortWithinPartitions("bucket", "block").mapInArrow(meet, schema)
    scores = found.groupBy("block").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(house.customers).cast("long").alias("train_tokens"), "base_score", "score")


def perplexity(scores: DataFrame) -> DataFrame:
    """Perplexity per token of each scored row: 10 to the negative mean log10 probability."""
    return scores.select("doc_id", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def scored_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus scored by a model that has not seen a held-out fifth of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model, house = fit(docs.where(~held_out))
    scores = score(docs, model, house)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
