"""Made-up documents with the odd rows that every corpus operation must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, rate double, copy int, keep string, stats string"

WORDS = "river stone under quiet morning small bright window carry follow house again letter garden road winter".split()
SHARED = "This long line stands in many of the documents, word for word."


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [sentence(rng, rng.randrange(1, 60)) + "\n" + sentence(rng, 12) for _ in range(40)]
    for i in range(0, 16, 2):
        texts[i] += f"\n  {SHARED.upper() if i % 4 else SHARED}\t\n{SHARED}\nlast"
    texts += [None, "", " ", "\n", "\n\n", " \t ", "é", "🙂 ok", texts[3], texts[3], texts[5] + " more", "x" * 5000, "word " * 20_000]
    rows = [(7 * i % 101, t, "en", f"src{i % 3}" if i % 5 else None, len(t or ""), "f", 0.5, 9, "k", None) for i, t in enumerate(texts)]
    return rows + [rows[4], rows[4], (None, "a text without an id", None, None, None, None, None, None, None, None), (500, None, *[None] * 8)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Repeated rows, NULLs, empty and very long texts, and columns named like those of the results."""
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
