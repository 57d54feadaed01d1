"""Aligned tokens against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from farebox.llm import token_alignment


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner(files):
    return token_alignment.Aligner(*[open(f, "rb").read() for f in files])


def plain_alignment(aligner, text: str | None) -> tuple[int, int, str, list[tuple[int, int]]]:
    if not text:
        return 0, 0, "", []
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    if b"".join(aligner.a_bytes[i] for i in a) != (" " + text).encode() or b"".join(aligner.b_bytes[i] for i in b) != (" " + text).encode():
        return 0, 0, "", []
    groups, links, left, right, to_b = [], [], [], [], iter(b)
    size_a = size_b = 0
    for i in a:
        left.append(i)
        size_a += len(aligner.a_bytes[i])
        while size_b < size_a:
            right.append(next(to_b))
            size_b += len(aligner.b_bytes[right[-1]])
        if size_a == size_b:
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            links.append((i, right[-1]))
            left, right = [], []
    return len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


def expected(aligner, texts: list[str | None]) -> list[tuple]:
    aligned = {t: plain_alignment(aligner, t) for t in set(texts)}
    counts = Counter(link for t in texts for link in aligned[t][3])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = []
    for n_a, n_b, digest, links in map(aligned.get, texts):
        best = sum(counts[x] == most[x[1]] for x in links)
        rows.append((n_a, n_b, len(links), len(links), best, sum(counts[x] for x in links), digest))
    return rows


def test_alignment_of_odd_rows(docs, rows, no_docs, files, aligner):
    got = token_alignment.align_tokens(docs, *files).collect()
    want = [(r[0], *e) for r, e in zip(rows, expected(aligner, [r[1] for r in rows]))]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert token_alignment.align_tokens(no_docs, *files).collect() == []


def test_special_strings_marks_and_copies(spark, files, aligner):
    texts = ["<|endoftext|> and </s> <s> <unk>", "a▁b", "tab\tand\r\nlines  ", "naïve 🙂 ①ﬁ", "\x00 null", "<0x41> A", " " * 200_000, *["one text, many copies"] * 50]
    got = token_alignment.align_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), *files).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == expected(aligner, texts)
    assert sorted(got)[0].n_a > 10 and sorted(got)[1].n_a == 0  # a lower block in the text is not given back


def test_fast_ids_equal_those_of_the_library(aligner):
    rng = random.Random(6)
    texts = [" " + "".join(rng.choice("ab thé'sll 12.!\n\t🙂中") for _ in range(rng.randrange(60))) for _ in range(3000)]
    assert [aligner.ids_of_a(t) for t in texts] == [e.ids for e in aligner.a.encode_batch(texts, add_special_tokens=False)]
