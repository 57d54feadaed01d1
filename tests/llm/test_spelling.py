"""Spelling variants against all edits of all words."""

from __future__ import annotations

import random
import re

import pytest

from farebox.llm import spelling


def brute_variants(counts: dict[str, int]) -> dict[str, tuple]:
    letters = sorted(set("".join(counts)))

    def near(word: str) -> set[str]:
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
        return (edits - {word}) & counts.keys()

    form, found = {}, {w: near(w) for w in counts}
    for word, others in found.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best
    out = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, n, len(found[word]), counts.get(form.get(word)))
    return out


def made_up_counts() -> dict[str, int]:
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 8))): rng.randrange(3, 200) for _ in range(400)}
    chain = {"garden": 800, "gardin": 400, "gardim": 200, "gjrdim": 100, "gjrdxm": 50, "gxrdxm": 25}
    long = {"ab" * 40: 9, "ab" * 39 + "a": 30, "ab" * 39 + "aÿ": 90}
    return words | chain | long | {"aaaaaa": 7, "aaaaaaa": 7, "÷×ÀÀ": 3, "÷×À": 6}


@pytest.mark.parametrize("blocks", [spelling.MAX_BLOCKS, 16])
def test_variants_equal_brute_force_in_one_pass_or_many(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "MAX_BLOCKS", blocks)
    counts = made_up_counts()
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n int")).collect()
    assert len(got) == len(counts)
    assert {r.word: tuple(r)[1:] for r in got} == brute_variants(counts)


def test_words_of_odd_documents(spark, docs, rows, no_docs):
    got = sorted((r.doc_id or -1, r.word) for r in spelling.words_of(docs).collect())
    runs = [(i or -1, w.lower()) for i, t, *_ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert got == sorted(runs)
    assert spelling.words_of(spark.createDataFrame([(1, "ÉtÉ-ABC naïve")], "doc_id int, text string")).count() == 3
    common = spelling.vocabulary(spelling.words_of(docs), min_chars=5, min_count=3).collect()
    assert all(len(r.word) >= 5 and r.n == [w for _, w in runs].count(r.word) >= 3 for r in common) and common
    assert spelling.spelling_variants(spelling.vocabulary(spelling.words_of(no_docs))).collect() == []
