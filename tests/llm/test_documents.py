"""Operations on documents against brute force, over made-up and odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from farebox.llm import license_scan, line_dedup, mixing, secret_scan, simhash, syncmers

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_repeated_lines_stay_only_in_the_last_document(docs, rows):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(line.strip(BLANKS)) >= 40:
                holders[line.strip(BLANKS).translate(LOWER)].add(doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        keep = [ln for ln in lines if doc_id is None or len(h := holders.get(ln.strip(BLANKS).translate(LOWER), ())) < 5 or doc_id == max(h)]
        expected[doc_id, "\n".join(keep), len(lines), len(lines) - len(keep)] += 1
    got = line_dedup.dedup_lines(docs)
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == expected
    assert sum(n * k[3] for k, n in expected.items()) > 5
    assert set(docs.columns) < set(got.columns)


def brute_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    smallest = {}
    for p, first in prints.items():
        smallest[label[p]] = min(first, smallest.get(label[p], first))
    return {p: smallest[label[p]] for p in prints}


def test_near_duplicate_groups(docs, rows):
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            p = brute_fingerprint(text)
            first[p] = min(doc_id, first.get(p, doc_id))
    component = brute_components(first, 4)
    expected = Counter((i, p if p < 1 << 63 else p - (1 << 64), component.get(p)) for i, t, *_ in rows for p in [brute_fingerprint(t)])
    got = Counter(tuple(r) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == expected

    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {None} | set(component.values())


def test_full_buckets_give_the_same_groups():
    """Many fingerprints that share a bucket's bits but are far apart, with close pairs among them."""
    rng = np.random.default_rng(3)
    members = np.unique(rng.integers(0, 1 << 36, 6000, dtype=np.int64))
    members = np.unique(np.r_[members, members[:200] ^ 0b1011, members[:50] ^ (1 << 30)])
    assert len(members) > simhash.FULL

    def groups(links: list[tuple[int, int]]) -> set[frozenset[int]]:
        joined = {}
        for a, b in links:
            one = joined.get(a, {a}) | joined.get(b, {b})
            joined.update(dict.fromkeys(one, one))
        return set(map(frozenset, joined.values()))

    assert groups(simhash._bucket_links(members, 4)) == groups(simhash._spanning_links(members, 4))


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    same, other, third = (sentence(random.Random(i), 50) for i in range(3))
    rows = [(1, same), (2, same), (2, other), (3, third), (3, third), (None, third), (None, ""), (None, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, same), (2, other), (3, third), (None, "")])


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_chains_of_close_fingerprints(spark):
    # A dense group around one value, a chain of small steps, and values far apart.
    dense = [0x5555555555555555 ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(20, 40)]
    chain = [(1 << (3 * i)) - 1 for i in range(21)]
    far = [int.from_bytes(hashlib.sha256(bytes([i])).digest()[:8], "little") for i in range(60)]
    values = dict.fromkeys([*dense, *chain, *far])
    signed = {v - (1 << 64) if v >> 63 else v: i for i, v in enumerate(values)}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4)
    assert links.count() < 60 * len(dense)
    from farebox.llm.components import connected_components

    found = {r.node: r.component for r in connected_components(links).collect()}
    component = brute_components({v % (1 << 64): i for v, i in signed.items()}, 4)
    by_brute = Counter(component.values())
    by_spark = Counter(found.get(v, v) for v in signed)
    assert sorted(by_brute.values()) == sorted(by_spark.values())


SECRETS = [  # made up for the test, none of them real
    (1, 'login with password = "abcdef123456" and go'),
    (2, "token = password: abcdefghijkl"),
    (3, "AKIAABCDEFGHIJ1234 and AKIASHORT"),
    (4, "🙂 0123456789abcdef0 é API_KEY:'x.y-z/a+b=c_12'"),
    (5, "value Zq8vT3xKp0Lw7RbYc5Nf2HsDj9 end"),
    (6, "value ExampleZq8vT3xKp0Lw7RbYc5Nf2HsDj9 end"),
    (7, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"),
    (8, None),
    (9, ""),
    (9, "secret=" + "k" * 50_000),
]


def brute_secrets(text: str | None) -> str:
    found = []
    rules = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    for order, (kind, pattern, group, least) in enumerate(rules):
        for m in re.finditer(pattern, text or "", re.ASCII):
            if len(m[group]) >= least:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(found))


def test_secrets_match_the_patterns_and_look_random(spark):
    secrets = spark.createDataFrame(SECRETS, "doc_id long, text string")
    got = {(r.doc_id, r.text): r.spans for r in secret_scan.find_secrets(secrets).join(secrets, "doc_id").select("doc_id", "text", secret_scan.written_spans(F.col("secrets")).alias("spans")).collect() if r.doc_id < 9}
    for doc_id, text in SECRETS[:8]:
        base = [s for s in got[doc_id, text].split(",") if "entropy" not in s]
        assert ",".join(filter(None, base)) == brute_secrets(text)
    assert got[5, SECRETS[4][1]] == "base64_entropy:6:32"
    assert got[6, SECRETS[5][1]] == ""  # on the allow-list
    nine = secret_scan.find_secrets(secrets.where("doc_id = 9")).select(secret_scan.written_spans(F.col("secrets"))).collect()
    assert sorted(r[0] for r in nine) == ["", "assign:0:50007"]


def entropy_finds(spark, texts: list[str]) -> list[list[str]]:
    """The strings found by entropy in each text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs).orderBy("doc_id").collect()
    return [[s.string for s in r.secrets if "entropy" in secret_scan.KINDS[s.kind]] for r in found]


def test_hexadecimal_keys_behind_other_characters(spark):
    key = "7F3A9C0E5B18D26447AC1F9E03B5D8620A7EC49B"  # made up for the test, as are the words before it
    before = ["", "/", "-", "tok_", "key-", "https://host/path/"]
    found = entropy_finds(spark, [f"see {b}{key} there" for b in before])
    assert all(len(strings) == 1 and key in strings[0] for strings in found)


def test_allowed_words_in_a_path_hide_no_key(spark):
    key = "Zq8vT3xKp0Lw7RbYc5Nf2HsDj9Gm4WtE6uAi1BoX"  # made up for the test
    shown, after, hidden = entropy_finds(spark, [f"//example-bucket/{key}", f"{key}/placeholder", f"/bucket/example{key}"])
    assert len(shown) == len(after) == 1 and key in shown[0] and key in after[0]
    assert not any(key in s for s in hidden)


def test_paths_of_words_are_no_secrets(spark):
    """Ordinary paths, and the same with made-up random keys behind them."""
    paths = ["/host/2024/the-quick-brown-fox-jumps/over-lazy-dogs", "/usr/local/share/python/site-packages/numpy/core", "My_Holiday_Pictures_from_Lisbon2"]
    keys = ["qT7Zr0VbN3xKd9LwYf2HsC5uJm8PaE1g", "9f3A7c1E5b8D2f6A0c4E9b3D"]
    assert entropy_finds(spark, paths) == [[]] * len(paths)
    for path in paths[:2]:
        assert all(key in "".join(found) for key, found in zip(keys, entropy_finds(spark, [f"{path}/{key}" for key in keys])))


def test_entropy_windows_match_a_recount(spark):
    import math

    run = "aabbccddeeff00112233445566778899abcdef0123456789aaaaaaaaaaaaaaaaaaaaaaa"
    high = [
        i for i in range(len(run) - 19)
        if -sum(c / 20 * math.log2(c / 20) for c in Counter(run[i : i + 20]).values()) >= 3.5
    ]
    df = spark.createDataFrame([(run,)], "run string")
    at = df.select(secret_scan.random_stretch(F.col("run"), "0123456789abcdef", 3.5).alias("at")).first().at
    assert (at["first"], at["last"]) == (high[0] + 1, high[-1] + 20)


def test_poisson_counts_invert_the_distribution(spark):
    import math

    def invert(mean: float, u: float) -> int:
        k, p = 0, math.exp(-mean)
        below = p
        while below < u:
            k += 1
            p *= mean / k
            below += p
        return k

    cases = [(m, u) for m in (0.0, 0.1, 1.0, 3.7, 8.0) for u in (1e-9, 0.2, 0.5, 0.93, 0.999999)]
    got = spark.createDataFrame(cases, "m double, u double").select("m", "u", mixing.poisson_count(F.col("m"), F.col("u")).alias("k")).collect()
    assert all(r.k == invert(r.m, r.u) for r in got)


def test_sources_reach_their_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 3.0), ("large", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, epochs=2.0, seed=3)
    by_source = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(by_source["small"] - 9000) < 400 and abs(by_source["large"] - 3000) < 250
    again = mixing.mix_sources(docs.repartition(3), weights, epochs=2.0, seed=3)
    assert again.exceptAll(mixed).isEmpty()
    first = [r.doc_id for r in mixed.select("doc_id").take(200)]
    assert len(set(first)) > 150  # copies of a document lie apart


def test_repetition_can_be_bounded(spark):
    texts = spark.createDataFrame([(i, "w" * 50_000 if i else "tiny", "large" if i else "small") for i in range(40)], "doc_id long, text string, source string")
    copies = [mixing.mix_sources(texts, most=most).where("source = 'small'").count() for most in (None, 5.0)]
    assert copies[0] > 300 and copies[1] < 30


def test_mixing_odd_rows(docs):
    mixed = mixing.mix_sources(docs, epochs=3.0)
    assert mixed.columns == [*(c for c in docs.columns if c != "copy"), "copy"]
    assert {r.source for r in mixed.select("source").collect()} == {None, "src0", "src1", "src2"}


def test_licence_notices(spark):
    mit = license_scan.TEMPLATES[2][1]
    filler = "some other words stand here and mean nothing at all " * 9
    texts = [
        (1, filler + "*** Released under the MIT LICENSE.### " + filler),
        (2, filler + mit.replace("a copy", "one copy", 1) + " " + filler),
        (3, filler),
        (4, "the MIT License"),
        (5, None),
        (6, ""),
        (7, ("Licensed under CC BY-NC 4.0. " + filler) * 2),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT"), (2, "MIT"), (7, "CC-BY-NC-4.0"), (7, "CC-BY-NC-4.0")]
    assert texts[0][1][found[0].start : found[0].end] == "Released under the MIT LICENSE.###"
    assert texts[1][1][found[1].start : found[1].end].startswith("Permission is hereby") and 0.8 <= found[1].containment < 1
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    assert all(license_scan.miss_probability(len(index.shingles[i]), 2 * size) < 1e-6 for size, those in index.by_size.items() for i in those)


@pytest.mark.parametrize("mark", ["# ", " * ", "// "])
def test_licence_notices_in_comments(spark, mark):
    long = [(i, t) for i, (_, t) in enumerate(license_scan.TEMPLATES) if len(t) > 80]
    texts = [(i, "int x;\n" + "\n".join(mark + line for line in textwrap.wrap(t, 60, break_on_hyphens=False)) + "\nint y;") for i, t in long]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    spans = {r.doc_id: dict(texts)[r.doc_id][r.start : r.end] for r in found if r.template == r.doc_id and r.containment == 1}
    assert spans == {i: t[len("int x;\n" + mark) : -len("\nint y;")] for i, t in texts}


def test_licence_families_and_versions():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    names = lambda text: [index.names[i] for i, *_ in index.matches(license_scan.words_of(text))]
    gnu = "This work is licensed under the GNU {}General Public License, version {}. "
    assert names(gnu.format("", 2) + gnu.format("", 3) + gnu.format("", 3)) == ["GPL-2.0", "GPL-3.0", "GPL-3.0"]
    assert names(gnu.format("Lesser ", "2.1") + gnu.format("Affero ", 3)) == ["LGPL-2.1", "AGPL-3.0"]
    assert names(gnu.format("", 9)) == names("Licensed under the Apache License, Version 7.0.") == []
    assert names("This is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.") == ["CC-BY-SA-4.0"]
    assert all(names(text) == [name] for name, text in license_scan.TEMPLATES)
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC", "CC0-1.0", "Unlicense"} < set(index.names)


def test_fingerprints_of_odd_rows(docs, rows):
    """Each text compared with itself in capitals and with its first three quarters."""
    texts = docs.select("doc_id", "text", F.upper("text").alias("loud"), F.expr("left(text, 3 * length(text) div 4)").alias("cut"))
    got = syncmers.compare_texts(texts, ["loud", "cut"]).collect()
    assert Counter(r.fingerprint for r in got) == Counter(syncmers.written(syncmers.fingerprint(t or "")) for _, t, *_ in rows)
    assert all(0 <= r.near_loud <= 1 and 0 <= r.near_cut <= 1 for r in got)
    assert all(r.near_cut > 0.4 for r in got if len(syncmers.read(r.fingerprint)[0]) > 40)


def test_written_fingerprints_read_back_and_stay_small():
    rng = random.Random(9)
    words = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(5000))
    for text in ("", "a", "short", words, "x" * 3000, words[:2000] + " " * 2000 + words[:2000]):
        one = syncmers.fingerprint(text)
        again = syncmers.read(syncmers.written(one))
        assert all((x == y).all() for x, y in zip(one, again)) and len(one[0]) == len(again[0])
    assert len(syncmers.written(syncmers.fingerprint(words))) < 0.3 * len(words)


def test_short_texts_are_judged_like_longer_ones():
    prints = [syncmers.fingerprint("abcdefghijklmnopq"[:n]) for n in range(1, 18)]
    assert all(syncmers.likeness(a, b) > 0 for a, b in zip(prints[5:], prints[6:]))


def test_syncmers_do_not_depend_on_their_surroundings():
    passage = "the passage that both of the texts have in common, long enough for anchors"
    a, b = syncmers.anchors("before " + passage + " after"), syncmers.anchors(passage)
    inside = (b[1] >= syncmers.K - 1) & (b[1] < len(passage))  # without those at its ends
    assert inside.any() and set(b[0][inside].tolist()) <= set(a[0].tolist())
    one = syncmers.fingerprint(passage)
    assert syncmers.written(one) == syncmers.written(syncmers.fingerprint(passage)) and syncmers.likeness(one, one) == 1.0
    assert syncmers.likeness(one, syncmers.fingerprint("")) == 0.0


def test_long_texts_show_a_shared_passage():
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n))
    for _ in range(5):
        passage = words(60)
        a, b = (syncmers.fingerprint(f"{words(n)} {passage} {words(20_000 - n)}") for n in (3000, 15_000))
        assert syncmers.likeness(a, b) > 0
        assert syncmers.likeness(a, syncmers.fingerprint(words(20_000))) == 0


def test_empty_table(no_docs):
    assert line_dedup.dedup_lines(no_docs).count() == 0
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert secret_scan.find_secrets(no_docs).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0
    assert license_scan.scan_licenses(no_docs).count() == 0
    assert syncmers.fingerprints(no_docs).count() == 0


@pytest.mark.parametrize("operation", [secret_scan.find_secrets, syncmers.fingerprints])
def test_every_odd_row_gets_a_result(docs, rows, operation):
    assert operation(docs).count() == len(rows)
