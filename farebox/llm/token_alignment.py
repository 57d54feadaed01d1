"""How the tokens of two tokenizers line up on a corpus.

A byte-level BPE and a SentencePiece vocabulary cut the same bytes differently.  Wherever both end a token at
the same byte, the two tokens link, and the stretch between two such places is a group.  Each different text is
tokenized and aligned once, however many documents hold it; counts of linked pairs are weighted by
its copies, and the measures of a text are joined back to its documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.tables import read_table, stored

PORTION = 1 << 20  # characters tokenized at a time, or one text
# How a byte-level BPE cuts a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{50000}")  # more than the fast encoder bears
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns the tokens of a byte-level BPE (A, a tokenizers file whose ids follow its merges) and a SentencePiece model (B)."""

    def __init__(self, bpe: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.a = Tokenizer.from_str(bpe.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        special = set(self.a.get_added_tokens_decoder())
        self.a_bytes = [b"" if i in special else bytes(letters[c] for c in name) for i, name in enumerate(names)]
        ranks = {name: i for i, name in enumerate(self.a_bytes) if name}
        self.fast = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([*map(len, table)]) for table in (self.a_bytes, self.b_bytes))
        written = [str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.inner, self.a_last, self.b_last = (np.array([w + mark for w in written], object) for mark in ",|;")

    def _piece(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[3:-1], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else self.b.id_to_piece(i).replace("▁", " ").encode()

    def ids_of_a(self, text: str) -> list[int]:
        """Ids of A; its own library is several times slower and takes only what the fast encoder cannot."""
        if len(text) >= 50_000 and LONG_BLANK.search(text):
            return self.a.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def tokens(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of A and B for each text; none where a vocabulary does not give back the text's bytes."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, data = self.ids_of_a(" " + text), f" {text}".encode()
            exact = data != b" " and data == b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b])
            yield (np.array(a), np.array(b)) if exact else (np.zeros(0, int), np.zeros(0, int))

    def shared_ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``a`` and in ``b`` of the tokens that end at the same byte."""
        return np.intersect1d(self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum(), assume_unique=True, return_indices=True)[1:]

    def written_groups(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        text_a, text_b = self.inner[a], self.inner[b]
        text_a[ends_a], text_b[ends_b] = self.a_last[a[ends_a]], self.b_last[b[ends_b]]
        out = np.empty(len(a) + len(b), object)
        group_a = np.searchsorted(ends_a, np.arange(len(a)))
        group_b = np.searchsorted(ends_b, np.arange(len(b)))
        out[np.arange(len(a)) + np.r_[0, ends_b + 1][group_a]] = text_a
        out[np.arange(len(b)) + ends_a[group_b] + 1] = text_b
        return "".join(out.tolist())[:-1]


def _portions(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts and the place of the first, about ``PORTION`` characters at a time."""
    now, size, first = [], 0, 0
    for at, text in enumerate(texts):
        now.append(text.as_py())
        size += len(now[-1])
        if size >= PORTION:
            yield first, now
            now, size, first = [], 0, at + 1
    if now:
        yield first, now


def _aligned(texts: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """``digest``, ``copies``, ``n_a``, ``n_b``, ``groups_sha256`` and the linked ids of every text, as 32-bit numbers."""
    with open(bpe_file, "rb") as bpe, open(piece_file, "rb") as pieces:
        files = texts.sparkSession.sparkContext.broadcast((bpe.read(), pieces.read()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            for first, portion in _portions(batch.column(2)):
                rows = []
                for a, b in aligner.tokens(portion):
                    ends_a, ends_b = aligner.shared_ends(a, b)
                    groups = hashlib.sha256(aligner.written_groups(a, b, ends_a, ends_b).encode()).hexdigest() if len(a) else ""
                    links = (a[ends_a].astype("<u4"), b[ends_b].astype("<u4"))
                    rows.append((len(a), len(b), groups, links[0].tobytes(), links[1].tobytes()))
                known = batch.slice(first, len(rows)).columns[:2]
                yield pa.RecordBatch.from_arrays([*known, *map(pa.array, zip(*rows))], names)

    schema = "digest binary, copies long, n_a long, n_b long, groups_sha256 string, linked_a binary, linked_b binary"
    names = [c.split()[0] for c in schema.split(", ")]
    return texts.select("digest", "copies", "text").mapInArrow(run, schema)


def _pair_keys(a: bytes, b: bytes) -> np.ndarray:
    """One number for each linked pair: the id of A above that of B."""
    return np.frombuffer(a, "<u4").astype(np.int64) << 32 | np.frombuffer(b, "<u4")


def _summed(keys: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, at, np.concatenate(weights))
    return found, total


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n``: how many links of the corpus hold each pair of ids, copies of a text included.

    Links are summed within each task before they are shuffled.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for copies, a, b in zip(*(batch.column(i) for i in range(3))):
                keys.append(_pair_keys(a.as_py(), b.as_py()))
                weights.append(np.full(len(keys[-1]), copies.as_py()))
                held += len(keys[-1])
                if held > 4 * PORTION:
                    found, total = _summed(keys, weights)
                    keys, weights, held = [found], [total], 0
        yield pa.RecordBatch.from_arrays([*map(pa.array, _summed(keys, weights))], ["pair", "n"])

    sums = aligned.select("copies", "linked_a", "linked_b").mapInArrow(run, "pair long, n long")
    return sums.groupBy("pair").agg(F.sum("n").alias("n"))


def _measured(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to aligned texts.

    Of two linked tokens one is the end of the other, so a vocabulary of V tokens of L bytes has at most V * L
    pairs: less than a million here, whatever the corpus.  That table is broadcast.
    """
    best = pairs.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("most"))
    table = pairs.join(best, F.col("pair").bitwiseAND(0xFFFFFFFF) == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    rows = table.toArrow().sort_by("pair")
    counts = aligned.sparkSession.sparkContext.broadcast(tuple(rows[c].to_numpy() for c in ("pair", "n", "best")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = counts.value
        for batch in batches:
            found = []
            for a, b in zip(batch.column(4), batch.column(5)):
                at = np.searchsorted(keys, _pair_keys(a.as_py(), b.as_py()))
                found.append((len(at), int(best[at].sum()), int(n[at].sum())))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *[pa.array(c, pa.int64()) for c in zip(*found)]], names)

    schema = "digest binary, n_a long, n_b long, groups_sha256 string, n_links long, n_best long, count_sum long"
    names = [c.split()[0] for c in schema.split(", ")]
    return aligned.select(*names[:4], "linked_a", "linked_b").mapInArrow(run, schema)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def align_tokens(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two vocabularies line up on each row of ``docs`` (``doc_id``, ``text``).

    ``n_a`` and ``n_b`` count the tokens, without special ones, of a space and the text; ``n_groups`` the
    stretches between shared token ends and ``n_links`` the pairs of tokens that end together;
    ``n_best`` those links whose pair is the commonest of the corpus for its B token, ties included;
    ``count_sum`` adds up how often the corpus links each pair.  ``groups_sha256`` is a digest of the groups.

    NULL and empty texts, and texts that a vocabulary cannot give back byte for byte, have no tokens:
    zeros and ''.  Repeated rows and ids each keep their row and count in full; an empty table
    gives an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(_aligned(texts.withColumn("digest", _digest(F.col("text"))), bpe_file, piece_file), "aligned-texts")
    pairs = stored(link_counts(aligned), "linked-pairs")
    measured = stored(_measured(aligned, pairs).withColumn("n_groups", F.col("n_links")), "measured-texts")
    joined = docs.select("doc_id", _digest(F.col("text")).alias("digest")).join(measured, "digest", "left")
    return joined.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def aligned_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, from the folder that ``TOKENIZER_DIR`` names, on the corpus."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, folder, "documents"), *files)
