"""Models, vocabularies and code search against libraries, brute force and held-out rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import code_search, pitman_yor, quality_model, sentencepiece_codec


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_the_library(docs, no_docs, rows, model_file):
    got = sentencepiece_codec.encode_and_decode(docs, model_file).collect()
    assert len(got) == len(rows) and all(r.agrees for r in got)
    assert sorted(r.decoded for r in got) == sorted(t or "" for _, t, *_ in rows)
    assert sentencepiece_codec.encode_and_decode(no_docs, model_file).count() == 0


def test_random_strings_encode_like_the_library(model_file):
    with open(model_file, "rb") as file:
        codec = sentencepiece_codec.PieceCodec(file.read())
    rng = random.Random(2)
    texts = ["".join(rng.choice(" \n▁ab thein.é\t🙂①") for _ in range(rng.randrange(90))) for _ in range(3000)]
    ids = [i.tolist() for i in codec.encode(texts)]
    assert ids == codec.library.encode(texts, add_eos=True)
    assert [codec.decode(i) for i in ids] == codec.library.decode(ids)
    for text in texts[:200]:
        assert codec.merge("▁" + text.replace(" ", "▁")) == ids[texts.index(text)][:-1] or not text


def test_isotonic_steps_pool_neighbours():
    raw, steps = quality_model.isotonic_steps(np.array([1.0, 2, 3, 4]), np.array([0.0, 3, 1, 4]), np.array([4.0, 4, 4, 4]))
    assert steps.tolist() == [0, 0.5, 1] and raw.tolist() == [1, 2.5, 4]


def test_classifier_learns_from_statistics(spark, docs, rows):
    rng = random.Random(1)
    good = [(i, " ".join(rng.choice("a quiet river runs through the old town and on".split()) for _ in range(40))) for i in range(400)]
    bad = [(i, " ".join(rng.choice("BUY!! NOW!! $$$ ### free|| cash|".split()) for _ in range(40))) for i in range(400, 600)]
    texts = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") < 400).cast("int").alias("label"))
    stats = quality_model.document_statistics(texts)
    model = quality_model.fit_quality_model(stats, labels.where("doc_id % 3 <> 0"))
    held_out = quality_model.score_quality(stats, model).where("doc_id % 3 = 0").collect()
    assert all((r.score >= 0.3) == (r.doc_id < 400) for r in held_out)
    assert quality_model.keep_good_documents(texts, model).count() == 400
    odd = quality_model.score_quality(quality_model.document_statistics(docs), model).collect()
    assert len(odd) == len(rows) and all(0 <= r.score <= 1 for r in odd)


def test_classifier_without_labels_keeps_all(docs, no_docs, rows, spark):
    stats = quality_model.document_statistics(docs)
    model = quality_model.fit_quality_model(stats, spark.createDataFrame([], "doc_id long, label int"))
    assert quality_model.keep_good_documents(docs, model).count() == len(rows)
    assert quality_model.keep_good_documents(no_docs, model).count() == 0


def test_words_of_many_texts_are_those_that_splitting_gives():
    texts = [None, "", " \n", "One two\x0bONE\x1ctwo\r\n", "É é e\u0301 \u00a0 🙂", "zero\x00 zero", "x" * 5000, " ".join("ab" * n for n in range(1, 40))]
    ids, ends = pitman_yor.tokens_of(texts)
    words = [[*(t or "").encode().lower().split(), None] for t in texts]
    assert np.diff(ends, prepend=0).tolist() == [len(w) for w in words]
    ids_of = {}
    assert all(ids_of.setdefault(w, i) == i for w, i in zip(sum(words, []), ids.tolist()))
    assert len(set(ids_of.values())) == len(ids_of)
    assert ids_of[None] == pitman_yor.END
    assert [i for t in texts for i in pitman_yor.token_ids(t)] == ids.tolist()


def test_language_model_is_a_distribution_and_beats_word_frequencies(spark, docs, rows, no_docs):
    rng = random.Random(4)
    tongues = ["the sea and a boat on the wide water of the bay".split(), "der see und ein boot auf dem weiten wasser der bucht".split()]
    texts = [(i, " ".join(rng.choice(tongues[i % 2]) + rng.choice(["", "", "", str(rng.randrange(500))]) for _ in range(80))) for i in range(300)]
    corpus = spark.createDataFrame(texts, "doc_id long, text string")
    model, house = pitman_yor.fit(corpus.where("doc_id < 200"))
    table = {r.key: r for r in model.collect()}
    words = np.array([k for k, r in table.items() if r.parent is not None])
    for u in words:  # every word is a context of its own
        gains = [table[k].gain if k in table else 0 for k in pitman_yor.pair_ids(np.full(len(words), u), words).tolist()]
        total = sum(table[w].parent * 10**gain for w, gain in zip(words.tolist(), gains)) + house.unknown
        assert table[int(u)].escape * total == pytest.approx(1, abs=1e-5)

    counts = Counter(w for i, t in texts if i < 200 for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    got = pitman_yor.score(corpus.where("doc_id >= 200"), model, house).collect()
    for r in got:
        tokens = [*texts[r.doc_id][1].split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens))
    assert sum(r.score for r in got) > 0.95 * sum(r.base_score for r in got)

    assert pitman_yor.score(docs, model, house).count() == len(rows)
    assert pitman_yor.score(no_docs, model, house).count() == 0


def test_fitting_exchanges_packed_buckets_and_no_row_per_pair(spark, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(100)) for _ in range(40)]
    monkeypatch.setattr(pitman_yor, "BUCKET", 500)
    monkeypatch.setattr(pitman_yor, "CHUNK", 300)
    rows_of, store = {}, pitman_yor.stored

    def counted(df, purpose):
        table = store(df, purpose)
        rows_of[purpose] = table.count()
        return table

    monkeypatch.setattr(pitman_yor, "stored", counted)
    model, house = pitman_yor.fit(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    ids = [pitman_yor.token_ids(t) for t in texts]
    words = Counter(i for text in ids for i in text.tolist())
    pairs = Counter(i for text in ids for i in pitman_yor.pair_ids(pitman_yor.before(text), text).tolist())
    table = {r.key: r for r in model.collect()}
    assert {k: r.n for k, r in table.items()} == words | pairs
    assert rows_of.pop("probabilities") == len(table) and 1 < max(rows_of.values()) < len(pairs) / 5

    known = np.array(list(words))
    for u in known[:20]:  # totals over all buckets make every context a distribution
        gains = [table[k].gain if k in table else 0 for k in pitman_yor.pair_ids(np.full(len(known), u), known).tolist()]
        total = sum(table[w].parent * 10**gain for w, gain in zip(words, gains)) + house.unknown
        assert table[int(u)].escape * total == pytest.approx(1, abs=1e-5)


def test_every_preceding_word_tells_what_follows(spark):
    # Forty words, each of which is always followed by the same one.
    rng = random.Random(6)
    texts = [(i, " ".join(f"w{a} v{a}" for a in rng.choices(range(40), k=50))) for i in range(100)]
    corpus = spark.createDataFrame(texts, "doc_id long, text string")
    got = pitman_yor.score(corpus, *pitman_yor.fit(corpus)).collect()
    assert all(r.score > 0.6 * r.base_score for r in got)


def test_rare_words_are_scored_alike_by_the_join(spark, monkeypatch):
    corpus = spark.createDataFrame([(i, f"one two three w{i % 7} one") for i in range(50)], "doc_id long, text string")
    model, house = pitman_yor.fit(corpus)
    sent = {r.doc_id: r.score for r in pitman_yor.score(corpus, model, house).collect()}
    monkeypatch.setattr(pitman_yor, "FREQUENT", 2)
    joined = {r.doc_id: r.score for r in pitman_yor.score(corpus, model, house).collect()}
    assert joined == pytest.approx(sent, rel=1e-5)


def test_model_of_an_empty_corpus(no_docs, docs, rows):
    model, house = pitman_yor.fit(no_docs)
    got = pitman_yor.score(docs, model, house).collect()
    assert len(got) == len(rows) and all(r.n_known == 0 and math.isfinite(r.score) for r in got)


@pytest.mark.parametrize("width", [8, 13, 20])
def test_nearest_codes_equal_brute_force(spark, width):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 40))
    vectors[50:110] = vectors[7]  # a very common vector
    odd = [(900, None), (901, [1.0]), (None, vectors[0].tolist()), (3, vectors[3].tolist())]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    codes = code_search.sign_codes(table, 40, width)
    got = {}
    for r in code_search.nearest_codes(codes.where("vec_id % 20 = 0"), codes, k=6, segments=40 // width, width=width).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.distance, r.vec_id)
    bits = vectors > 0
    for q in range(0, 300, 20):
        brute = sorted((int((bits[q] != bits[i]).sum()), i) for i in range(300) if i != q)[:6]
        assert [got[q][n] for n in range(1, 7)] == brute
    few = codes.where("vec_id < 3")
    assert code_search.nearest_codes(few, few, k=6, segments=40 // width, width=width).count() == 6
    assert code_search.nearest_codes(few.limit(0), few.limit(0), k=6, segments=40 // width, width=width).count() == 0


def test_search_over_many_blocks_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(code_search, "BLOCK_CODES", 150)
    monkeypatch.setattr(code_search, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(code_search, "LOOKUP_COST", 1)
    vectors = np.random.default_rng(4).normal(size=(700, 64))
    vectors[100:400] = np.where(np.arange(300)[:, None] % 64 == np.arange(64), -1, 1) * vectors[5]  # near copies
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    codes = code_search.sign_codes(table, 64, 10)
    got = {}
    for r in code_search.nearest_codes(codes.where("vec_id % 20 = 5"), codes, k=5, segments=6, width=10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.distance, r.vec_id)
    bits = vectors > 0
    for q in range(5, 700, 20):
        brute = sorted((int((bits[q] != bits[i]).sum()), i) for i in range(700) if i != q)[:5]
        assert [got[q][n] for n in range(1, 6)] == brute


def test_one_longer_vector_hides_no_others(spark, tmp_path):
    rng = np.random.default_rng(9)
    vectors = [(i, rng.normal(size=64).tolist()) for i in range(250)]
    odd = [(901, [-1.0] * 64 + [1.0]), (902, [1.0] * 3), (903, []), (904, None)]
    found = []
    for name, rows in [("even", vectors), ("odd", vectors + odd)]:
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found.append({(r.query_id, r["rank"]): r.distance for r in code_search.nearest_vectors(spark, f"{tmp_path}/{name}").collect()})
    even, odd = found
    assert len(even) == 30 and even.keys() == odd.keys() and all(odd[k] <= even[k] for k in even)
