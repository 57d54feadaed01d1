"""The jobs over a stored corpus and the staged pipeline, on a small corpus with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import license_scan, line_dedup, mixing, pitman_yor, quality_model, secret_scan, sentencepiece_codec, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = "A long line that many of the documents have in common, word for word."
NOTICE = "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose and junk with labels, a repeated line, near copies, a made-up key and texts that are empty or NULL."""
    rng = random.Random(12)
    prose = lambda n: " ".join(rng.choice("a quiet river runs through the old town and on to the grey sea where boats wait".split()) + rng.choice(["", "", "s", "ing"]) for _ in range(n))
    texts = [prose(120) for _ in range(160)] + [" ".join(rng.choice("BUY!! NOW!! $$$ ### free|| cash|".split()) for _ in range(60)) for _ in range(80)]
    for i in range(0, 12):
        texts[i] += f"\n  {SHARED}\nend"
    texts += [texts[20], texts[20], texts[21] + " more", None, "", "\n", "secret = AbCdEf123456789", NOTICE, "x" * 50_000]
    rows = [(3 * i, t, "en", f"src{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(3 * i, int(i < 160), 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: t or "" for i, t, *_ in rows}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def test_secrets(spark, corpus):
    folder, texts = corpus
    got = {r.doc_id: r for r in secret_scan.corpus_secrets(spark, folder).collect()}
    assert got.keys() == texts.keys()
    (key,) = [i for i, t in texts.items() if t.startswith("secret")]
    assert (got[key].n_assign, got[key].n_access, got[key].n_hex, got[key].base_sha256) == (1, 0, 0, sha("assign:0:24"))
    assert all(r.n_assign == r.n_access == r.n_hex == 0 and r.base_sha256 == sha("") for i, r in got.items() if i != key)


def test_near_duplicates(spark, corpus):
    folder, texts = corpus
    got = {r.doc_id: r for r in simhash.simhash_groups(spark, folder).collect()}
    prints = {i: simhash.fingerprint(t, 4) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    smallest = {}
    for i in sorted(texts):
        front = [i] if i not in smallest else []
        while front:
            at = front.pop()
            if at not in smallest:
                smallest[at] = i
                front += [j for j in texts if (prints[at] ^ prints[j]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == smallest


def test_ids_and_decoded_texts(spark, corpus):
    folder, texts = corpus
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in sentencepiece_codec.encoded_corpus(spark, folder).collect():
        ids = library.encode(texts[r.doc_id], add_eos=True)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))


def test_quality_of_held_out_documents(spark, corpus):
    folder, texts = corpus
    got = {r.doc_id: r for r in quality_model.quality_scores(spark, folder).collect()}
    assert got.keys() == texts.keys() and all(r.held_out == (checksum(i) == 0) and r.predicted == (r.score >= 0.3) for i, r in got.items())
    assert all(r.predicted == (i < 480) for i, r in got.items() if r.held_out and i < 720)


def test_language_model_columns(spark, corpus):
    folder, texts = corpus
    tokens = {i: [*t.encode().lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if checksum(i) != 1 for w in words)
    below = counts.total() + 0.5 * (len(counts) + 1)
    got = pitman_yor.scored_corpus(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (checksum(r.doc_id) == 1, len(words), sum(w in counts for w in words), counts.total())
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / below) for w in words))
    held_out = [r for r in got if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_lines_notices_and_mix(spark, corpus):
    folder, texts = corpus
    last = max(i for i, t in texts.items() if SHARED in t)
    for r in line_dedup.deduplicated_lines(spark, folder).collect():
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if x.strip() != SHARED or r.doc_id == last]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert {r.doc_id for r in license_scan.licensed_documents(spark, folder).collect()} == {i for i, t in texts.items() if t == NOTICE}
    mixed = mixing.mixed_corpus(spark, folder)
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} <= texts.keys() and mixed.count() > len(texts) / 2


def test_pipeline_stages_take_effect(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).cache()
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns and docs.dtypes == before.dtypes
        if name == "quality classifier":
            assert not docs.where(F.col("text").contains("BUY!!")).count() and docs.where("doc_id < 480").count() == 160
        if name == "line dedup":
            assert docs.where(F.col("text").contains(SHARED)).count() == 1
        if name == "SimHash near-dedup":
            assert docs.where(F.col("text") == texts[60]).count() == 1
    good, lines, unique, _, encoded = sizes[1:]
    assert good < sizes[0] and lines == good and unique < lines and encoded == sizes[-2]
    assert docs.where("NOT agrees").count() == 0
    assert corpus_pipeline.run(spark, folder).count() == encoded
