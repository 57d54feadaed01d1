"""Encoding to and decoding from the ids of a SentencePiece merge vocabulary.

A text becomes ids by merging its characters: all adjacent pairs that form a piece
stand on an agenda ordered by score, and the best pair is merged until none is
left.  No piece of such a vocabulary spans the start of a word, so words are merged
on their own and remembered.  Every batch is also encoded and decoded by the
sentencepiece library and the result says whether both agree.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table

SPACE = "▁"  # how pieces write a space
WORDS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
REMEMBERED = 300_000
LONGEST_TOGETHER = 48
TOGETHER = 4_000
ID = np.dtype(np.int32)
NEVER = np.int64(1) << 60


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("replace_each_byte", _each_byte)


class PieceCodec:
    """A merge vocabulary with byte fallback, read from a model through the library."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i) for i in range(size)]
        is_byte = [self.library.is_byte(i) for i in range(size)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if is_byte[i]}
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i] and not is_byte[i]}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("the vocabulary has pieces that span words")
        scores = sorted({self.library.get_score(i) for i in self.ids.values()}, reverse=True)
        place = {score: n for n, score in enumerate(scores)}
        self.order = {p: place[self.library.get_score(i)] for p, i in self.ids.items()}
        self.end, self.unknown = self.library.eos_id(), self.library.unk_id()
        self.written = [
            b"" if special[i] else bytes([int(p[3:5], 16)]) if is_byte[i] else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.written[self.unknown] = " \u2047 ".encode()

        # The same vocabulary as arrays: the piece of each character, and every pair
        # of pieces that merges, with the place of the merged piece in the order.
        self.of_char = np.full(0x110000, -1, np.int64)
        pairs = []
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
            for cut in range(1, len(piece)):
                if (left := self.ids.get(piece[:cut])) is not None and (right := self.ids.get(piece[cut:])) is not None:
                    pairs.append((left << 32 | right, self.order[piece], i))
        self.pairs, self.pair_order, self.merged = np.array(sorted(pairs) or [(-1, 0, 0)], np.int64).T.copy()
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of one word of any length, from an agenda of pairs in order of score, leftmost first among equals."""
        order = self.order
        symbols = list(word)
        agenda = [(order[p], i, p) for i, p in enumerate(map(str.__add__, symbols, symbols[1:])) if p in order]
        heapq.heapify(agenda)
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left]
            if right >= count or not symbols[left] or symbols[left] + symbols[right] != piece:
                continue  # one of the two has been merged with another neighbour
            symbols[left], symbols[right] = piece, ""
            follow = after[left] = after[right]
            if follow < count:
                before[follow] = left
                if (p := piece + symbols[follow]) in order:
                    heapq.heappush(agenda, (order[p], left, p))
            if (lead := before[left]) >= 0 and (p := symbols[lead] + piece) in order:
                heapq.heappush(agenda, (order[p], lead, p))
        return self._with_bytes([self.ids.get(s, -ord(s) - 1) if len(s) == 1 else self.ids[s] for s in symbols if s])

    def _with_bytes(self, ids: list[int]) -> list[int]:
        """Characters without a piece (given as -1 - code point) written as bytes."""
        if min(ids, default=0) >= 0:
            return ids
        return [x for i in ids for x in ([i] if i >= 0 else [self.bytes.get(b, self.unknown) for b in chr(-1 - i).encode()])]

    def _agenda(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For pairs of neighbours, when their turn comes (order, then position) and what they become."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        merges = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(merges, self.pair_order[at] << 32 | position, NEVER), self.merged[at]

    def merge_together(self, words: list[str]) -> list[bytes]:
        """The packed ids of many short words: each round merges the first pair on the agenda of every word."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        symbols = np.where(self.of_char[chars] >= 0, self.of_char[chars], -1 - chars)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        position = np.arange(len(symbols))
        turn, becomes = self._agenda(symbols, np.r_[symbols[1:], -1], position)
        turn[np.cumsum(lengths) - 1] = NEVER  # the last symbol of a word has no right neighbour
        done_word, done_symbol, done_position = [], [], []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            first = np.minimum.reduceat(turn, starts)
            lengths = np.diff(np.r_[starts, len(symbols)])
            ready = np.repeat(first == NEVER, lengths)
            if ready.any():
                for kept, now in ((done_word, word), (done_symbol, symbols), (done_position, position)):
                    kept.append(now[ready])
                word, symbols, position, turn, becomes = (x[~ready] for x in (word, symbols, position, turn, becomes))
                first, lengths = first[first != NEVER], lengths[first != NEVER]
                if not len(symbols):
                    break
            left = np.flatnonzero(turn == np.repeat(first, lengths))
            symbols[left] = becomes[left]
            turn[left] = np.where(turn[left + 1] == NEVER, NEVER, 0)  # taken up again below
            stay = np.ones(len(symbols), bool)
            stay[left + 1] = False
            last_of_word = np.r_[word[1:] != word[:-1], True]
            ends = last_of_word[left + 1]
            word, symbols, position, turn, becomes = (x[stay] for x in (word, symbols, position, turn, becomes))
            left -= np.arange(len(left))
            turn[left[ends]] = NEVER
            changed = np.r_[left[~ends], left[(left > 0) & (word[left - 1] == word[left])] - 1]
            turn[changed], becomes[changed] = self._agenda(symbols[changed], symbols[changed + 1], position[changed])
        order = np.argsort(np.concatenate(done_position), kind="stable")
        ids, of = np.concatenate(done_symbol)[order], np.concatenate(done_word)[order]
        cuts = np.searchsorted(of, np.arange(len(words) + 1))
        packed = ids.astype(ID).tobytes()
        found = [packed[a:b] for a, b in pairwise((cuts * ID.itemsize).tolist())]
        for w in np.unique(of[ids < 0]):
            found[w] = np.array(self._with_bytes(ids[cuts[w] : cuts[w + 1]].tolist()), ID).tobytes()
        return found

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        short = [w for w in words if 0 < len(w) <= LONGEST_TOGETHER]
        for at in range(0, len(short), TOGETHER):
            part = short[at : at + TOGETHER]
            self.known.update(zip(part, self.merge_together(part)))
        for word in words:
            if not 0 < len(word) <= LONGEST_TOGETHER:
                self.known[word] = np.array(self.merge(word), ID).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, the end id last."""
        split = []
        for text in texts:
            spaced = f"{SPACE}{text}".replace(" ", SPACE) if text else ""
            if SPACE * 2 in spaced:  # spaces in a row belong to the word after them
                split.append(WORDS.findall(spaced))
            else:
                split.append(spaced.replace(SPACE, f" {SPACE}").replace("\n", " \n ").split(" "))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(set().union(*split) - self.known.keys())
        known, end = self.known.__getitem__, np.array([self.end], ID).tobytes()
        return [np.frombuffer(b"".join(map(known, words)) + end, ID) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ids stand for; the space that encoding put in front goes."""
        text = b"".join(map(self.written.__getitem__, ids))
        return (text[1:] if text[:1] == b" " else text).decode("utf-8", "replace_each_byte")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """The codec of a Python worker, which keeps its tables and words from one task to the next."""
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids``, ``decoded`` and ``agrees`` of every row of ``docs``.

    ``ids`` are the ids of the whole text with the end id last, ``decoded`` the text
    they stand for, and ``agrees`` whether the sentencepiece library gives the same
    for both.  A NULL text counts as empty and gives only the end id.  ``model_file``
    is read once on the driver and travels with the job.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):  # bounds the memory of a batch of long texts
                batch = whole.slice(at, 500)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                ids = codec.encode(texts)
                expected = codec.library.encode(texts, add_eos=True, num_threads=1)
                decoded = [codec.decode(i.tolist()) for i in ids]
                agrees = [
                    len(mine) == len(its) and bool((mine == np.array(its, np.int32)).all()) and text == back
                    for mine, its, text, back in zip(ids, expected, decoded, codec.library.decode(expected, num_threads=1))
                ]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = pa.array(np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(decoded, pa.string()), pa.array(agrees)],
                    ["doc_id", "ids", "decoded", "agrees"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string, agrees boolean"
    )


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of ids and hashes of ids and decoded text, to compare encodings without storing them."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
        "agrees",
    )


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and decoded text of every document of the corpus, as counts and hashes.

    The vocabulary is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_digests(encode_and_decode(read_table(spark, folder, "documents"), model_file))
