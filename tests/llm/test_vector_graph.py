"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from farebox.llm import vector_graph

SCHEMA = "vec_id long, embedding array<float>, label int, kept string, node int, key string"


def made_up_vectors() -> list[tuple]:
    """Groups of near and exact copies, a chain of close pairs, and vectors without a direction."""
    rng = np.random.default_rng(8)
    groups = [rng.normal(size=16) + rng.normal(size=(n, 16)) * 0.08 for n in (2, 3, 120, 40)]
    angles = np.arange(12) * 0.3  # neighbours lie within range of each other, others do not
    chain = np.c_[np.cos(angles), np.sin(angles), np.zeros((12, 14))]
    rows = np.concatenate([*groups, chain, rng.normal(size=(300, 16)), np.repeat(rng.normal(size=(1, 16)), 30, axis=0)])
    labels = rng.integers(0, 2, len(rows)) * (np.arange(len(rows)) >= 177)
    out = [(int(i * 7 % 997), row.astype(np.float32).tolist(), int(x)) for i, (row, x) in enumerate(zip(rows, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    out += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, out[0][1], None), (2001, [1e30] * 16, 1), (2002, [1e-30] * 16, 1)]
    return [(*row, "x", 1, None) for row in out]


def brute(rows: list[tuple], limit: float) -> dict[int, tuple[int, int]]:
    units = {}
    for i, v, label, *_ in rows:
        if v and label is not None and None not in v and np.isfinite(v).all() and any(v):
            v = np.float32(v).astype(float)
            units[i] = (label, v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()))
    near = {i: [] for i, *_ in rows}
    for i, (a, v) in units.items():
        near[i] = [j for j, (b, w) in units.items() if i != j and a == b and len(v) == len(w) and v @ w >= limit]
    smallest = {}
    for i in sorted(near):
        front = [i] if i not in smallest else []
        while front:
            at = front.pop()
            if at not in smallest:
                smallest[at] = i
                front += near[at]
    return {i: (len(near[i]), smallest[i]) for i in near}


@pytest.mark.parametrize("cell, block", [(vector_graph.CELL, vector_graph.BLOCK), (60, 4096), (100_000, 50)])
def test_links_equal_brute_force(spark, monkeypatch, cell, block):
    """In one cell for each label, in many, and in cells cut into blocks."""
    monkeypatch.setattr(vector_graph, "CELL", cell)
    monkeypatch.setattr(vector_graph, "BLOCK", block)
    rows = made_up_vectors()
    got = vector_graph.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), limit=0.93).collect()
    want = brute(rows, 0.93)
    assert len(got) == len(rows) and all(r.kept == (r.component_id == r.vec_id) for r in got)
    found = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert all(found[i][0] <= want[i][0] for i in want)  # never a link below the limit
    total = sum(n for n, _ in want.values())
    assert sum(n for n, _ in found.values()) >= 0.97 * total
    if (cell, block) == (1024, 4096):
        assert found == want


def test_no_vectors(spark):
    assert vector_graph.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pruned_links_lead_in_different_directions():
    rows = np.array([[1, 0.0], [0.999, 0.04], [0.998, 0.06], [0.999, -0.04]])
    links = vector_graph.pruned_links(rows / np.linalg.norm(rows, axis=1, keepdims=True))
    assert links[0, :2].tolist() in ([1, 3], [3, 1]) and links[0, 2] == -1  # row 2 lies behind row 1
