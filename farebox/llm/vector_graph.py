"""Near-duplicate vectors, found by range search over a pruned neighbour graph.

Vectors of one label are dealt to the cells of their nearest centres, several cells each, so that close vectors
share a cell.  In every cell each vector gets links to near ones, pruned so that they
lead in different directions, and the lists that a vector has from its cells are united.  The search starts from the
medoid of a cell, walks greedily towards the vector in question, then widens to everything within range.
A sample of vectors is compared with all others to measure how many pairs were found; too few, and the
vectors are dealt to more cells.

A cell of very many vectors is cut into blocks, and each task searches two of them, so no task
gathers an unbounded cell and no pair is lost.  Only counts and one link per vector leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.tables import read_table, stored

CELL = 1024  # vectors that a centre should gather
CENTRES = 16_384  # at most, over all labels: the centres are broadcast
BLOCK = 4096  # vectors of a cell that a task takes at once, from either side
DEGREE = 16  # links of a vector from each cell
CANDIDATES = 48  # nearest vectors that the links are chosen from
BEAM = 8  # closest vectors that a walk keeps in view
SLACK = 1.2  # a link is dropped if another one leads this many times closer
AUDITED = 1000  # vectors compared with all others, at most
RECALL = 0.97  # share of their links that the search must find


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles of length 1."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_links(rows: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` links for each of ``rows`` (unit vectors), as places; -1 fills the rest.

    Takes the nearest candidate, then drops all candidates that it is ``SLACK`` times closer to, and so on.
    """
    count = len(rows)
    links = np.full((count, DEGREE), -1, np.int32)
    width = min(CANDIDATES, count - 1)
    for first in range(0, count if width > 0 else 0, 1024):
        mine = np.arange(first, min(first + 1024, count))
        close = rows[mine] @ rows.T
        close[np.arange(len(mine)), mine] = -2
        near = np.argpartition(-close, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(close, near, 1), axis=1, kind="stable"), 1)
        apart = 1 - np.take_along_axis(close, near, 1)
        open_ = np.ones(near.shape, bool)
        for slot in range(DEGREE):
            best = open_.argmax(axis=1)
            left = np.flatnonzero(open_.any(axis=1))
            if not len(left):
                break
            chosen = near[left, best[left]]
            links[mine[left], slot] = chosen
            between = 1 - np.einsum("ncd,nd->nc", rows[near[left]], rows[chosen])
            open_[left] &= SLACK * between > apart[left]
            open_[left, best[left]] = False
    return links


def _in_range(rows: np.ndarray, links: np.ndarray, asked: np.ndarray, starts: np.ndarray, limit: float) -> np.ndarray:
    """For each of ``asked``, which of ``rows`` the graph search finds at a cosine of ``limit`` or more."""
    count, each = len(asked), np.arange(len(asked))
    seen = np.zeros((count, len(rows)), bool)
    hits = np.zeros((count, len(rows)), bool)
    queries = rows[asked]
    # Greedy walk: look from the closest vector in view that has not been looked from yet.
    view = np.broadcast_to(starts, (count, len(starts)))
    cosine = queries @ rows[starts].T
    looked = np.zeros(view.shape, bool)
    seen[:, starts] = True
    hits[:, starts] = cosine >= limit
    while True:
        at = np.where(looked, -2, cosine).argmax(axis=1)
        active = np.flatnonzero(~looked[each, at])
        if not len(active):
            break
        looked[active, at[active]] = True
        ahead = links[view[active, at[active]]]
        value = np.einsum("nkd,nd->nk", rows[ahead], queries[active])
        fresh = (ahead >= 0) & ~seen[active[:, None], ahead]
        who, slot = np.nonzero(fresh)
        seen[active[who], ahead[who, slot]] = True
        hits[active[who], ahead[who, slot]] = value[who, slot] >= limit
        grown = [np.full((count, links.shape[1]), fill) for fill in (0, -2.0, True)]
        for new, part in zip(grown, (ahead, np.where(fresh, value, -2), ~fresh)):
            new[active] = part
        view, cosine, looked = (np.concatenate([old, new], axis=1) for old, new in zip((view, cosine, looked), grown))
        keep = np.argsort(-cosine, axis=1, kind="stable")[:, :BEAM]
        view, cosine, looked = (np.take_along_axis(x, keep, 1) for x in (view, cosine, looked))
    # Widening: from everything in range, and from the vector's own place, follow links either way until nothing new is.
    ahead, of = links.ravel(), np.repeat(np.arange(len(rows)), links.shape[1])
    there = ahead >= 0
    source, target = np.r_[of[there], ahead[there]], np.r_[ahead[there], of[there]]
    target = target[np.argsort(source, kind="stable")]
    degree = np.bincount(source, minlength=len(rows))
    begin = np.cumsum(degree) - degree
    seen[each, asked] = hits[each, asked] = True
    who, found = np.nonzero(hits)
    while len(who):
        many = degree[found]
        step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        who, ahead = np.repeat(who, many), target[np.repeat(begin[found], many) + step]
        fresh = ~seen[who, ahead]
        pairs = np.unique(who[fresh].astype(np.int64) * len(rows) + ahead[fresh])
        who, found = pairs // len(rows), pairs % len(rows)
        seen[who, found] = True
        close = np.zeros(len(who), bool)
        for at in range(0, len(who), 1 << 16):
            part = slice(at, at + (1 << 16))
            close[part] = np.einsum("nd,nd->n", rows[found[part]], queries[who[part]]) >= limit
        who, found = who[close], found[close]
        hits[who, found] = True
    return hits


def _groups(linked: np.ndarray) -> np.ndarray:
    """The first member of the group that the links of a symmetric table join each row to."""
    label = np.full(len(linked), -1)
    for root in range(len(linked)):
        front = [root] if label[root] < 0 else []
        label[front] = root
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
            label[front] = root
    return label


def _medoid(rows: np.ndarray) -> int:
    return int((rows @ rows.sum(axis=0)).argmax())


def _dealt(nodes: DataFrame, cells: int) -> DataFrame:
    """``nodes`` with ``cells``: the centres of their label that are nearest, up to so many.

    Labels of few vectors are one cell.  The centres are a sample of the vectors, ``CENTRES`` at most,
    without those in range of each other, so that a large group of close vectors has one centre.
    """
    sizes = nodes.groupBy("label", "size").agg(F.count("*").alias("members")).where(F.col("members") > CELL)
    large = stored(sizes, "large-labels")
    total = large.agg(F.sum("members")).first()[0] or 0
    share = min(1 / CELL, CENTRES / 2 / max(total, 1))
    by_chance = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30))
    picked = nodes.where(by_chance).join(large, ["label", "size"], "left_semi").select("label", "size", "vector").limit(CENTRES).toArrow()
    centres: dict[tuple[int, int], np.ndarray] = {}
    for key in sorted(set(zip(picked["label"].to_pylist(), picked["size"].to_pylist()))):
        mine = [row == key for row in zip(picked["label"].to_pylist(), picked["size"].to_pylist())]
        rows = _unit(picked["vector"].filter(pa.array(mine)))
        close = rows @ rows.T > 0.9
        kept: list[int] = []
        for at in range(len(rows)):
            if not close[at, kept].any():
                kept.append(at)
        centres[key] = rows[kept]
    shared = nodes.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            lists: list[list[int]] = [[0]] * len(keys)
            for key in set(keys) & set(shared.value):
                mine = np.flatnonzero([k == key for k in keys])
                away = -(_unit(batch.column(3).take(pa.array(mine))) @ shared.value[key].T)
                width = min(cells, away.shape[1])
                nearest = np.sort(np.argpartition(away, width - 1, axis=1)[:, :width], axis=1)
                for at, chosen in zip(mine, nearest.tolist()):
                    lists[at] = chosen
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], [*names, "cells"])

    names = ["node", "label", "size", "vector", "copies"]
    return nodes.select(*names).mapInArrow(run, "node long, label string, size int, vector array<double>, copies long, cells array<int>")


_CELL = ["label", "size", "cell"]


def _in_blocks(dealt: DataFrame) -> DataFrame:
    """One row for each cell of a vector, with the number of ``blocks`` that the cell is cut into and the vector's ``block``."""
    members = dealt.withColumn("cell", F.explode("cells"))
    full = stored(members.groupBy(*_CELL).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"), "full-cells")
    joined = members.join(full, _CELL, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return joined.withColumn("block", F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).cast("int"))


def _graph(members: DataFrame) -> DataFrame:
    """``node``, ``ahead``: the links of every vector from all of its cells."""

    def build(table: pa.Table) -> pa.Table:
        ids = table["node"].to_numpy()
        links = pruned_links(_unit(table["vector"]))
        ahead = [ids[row[row >= 0]] for row in links]
        return pa.table({"node": ids, "ahead": pa.array(ahead, pa.list_(pa.int64()))})

    lists = members.select(*_CELL, "block", "node", "vector").groupBy(*_CELL, "block").applyInArrow(build, "node long, ahead array<long>")
    return lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("ahead"))).alias("ahead"))


def _search(members: DataFrame, graph: DataFrame, limit: float) -> DataFrame:
    """``node``, ``links``, ``joined``: for each cell, how many vectors a vector links with and one that it is joined to.

    A pair that shares several cells counts in the first of them only.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids, block, copies = (table[c].to_numpy() for c in ("node", "block", "copies"))
        rows, cell = _unit(table["vector"]), table["cell"][0].as_py()
        first, second = table["one"][0].as_py(), table["two"][0].as_py()
        # The united lists, as far as they lead to vectors of this task.
        sizes = np.array([len(x) for x in table["ahead"].to_pylist()])
        ahead = table["ahead"].combine_chunks().flatten().to_numpy()
        at = np.minimum(np.searchsorted(ids, ahead), len(ids) - 1)
        here = ids[at] == ahead
        owner = np.repeat(np.arange(len(ids)), sizes)[here]
        slot = np.arange(len(owner)) - np.searchsorted(owner, owner)
        links = np.full((len(ids), slot.max(initial=0) + 1), -1)
        links[owner, slot] = at[here]
        starts = np.array([np.flatnonzero(block == b)[_medoid(rows[block == b])] for b in np.unique(block)])
        linked = np.zeros((len(ids), len(ids)), bool)
        for begin in range(0, len(ids), 512):
            asked = np.arange(begin, min(begin + 512, len(ids)))
            linked[asked] = _in_range(rows, links, asked, starts, limit)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(some, some)]
        joined = some[_groups(linked)]
        counted = linked if first == second else linked & (block[some][:, None] != block[some])
        others = [[c for c in x if c < cell] for x in table["cells"].take(pa.array(some)).to_pylist()]
        for earlier in {c for x in others for c in x}:  # pairs that an earlier cell has counted
            mine = np.array([earlier in x for x in others])
            counted &= ~(mine[:, None] & mine)
        return pa.table({"node": ids[some], "links": counted @ copies[some], "joined": ids[joined]})

    pairs = F.expr("transform(sequence(0, blocks - 1), b -> struct(least(b, block) as one, greatest(b, block) as two))")
    dealt = members.join(graph, "node").select("*", F.inline(pairs))
    wanted = dealt.select(*_CELL, "one", "two", "block", "node", "vector", "copies", "cells", "ahead")
    return wanted.groupBy(*_CELL, "one", "two").applyInArrow(run, "node long, links long, joined long")


def _recall(nodes: DataFrame, found: DataFrame, limit: float) -> float:
    """Share of the links of a sample of vectors that the search has found; the sample is compared with all vectors."""
    asked = nodes.orderBy(F.xxhash64("node", F.lit(3))).limit(AUDITED).select("node", "label", "size", "vector").toArrow()
    groups = {}
    keys = list(zip(asked["label"].to_pylist(), asked["size"].to_pylist()))
    for key in set(keys):
        mine = pa.array([k == key for k in keys])
        groups[key] = (asked["node"].filter(mine).to_numpy(), _unit(asked["vector"].filter(mine)))
    shared = nodes.sparkSession.sparkContext.broadcast(groups)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            for key in set(keys) & set(shared.value):
                mine = pa.array(np.flatnonzero([k == key for k in keys]))
                ids, rows = shared.value[key]
                close = rows @ _unit(batch.column(3).take(mine)).T >= limit
                close &= ids[:, None] != batch.column(0).take(mine).to_numpy()
                total = close @ batch.column(4).take(mine).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["node", "truly"])

    truth = nodes.select("node", "label", "size", "vector", "copies").mapInArrow(run, "node long, truly long").groupBy("node").agg(F.sum("truly").alias("truly"))
    got = truth.where("truly > 0").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    have, all_ = got.agg(F.sum(F.least(F.coalesce("links", F.lit(0)), "truly")), F.sum("truly")).first()
    return have / all_ if all_ else 1.0


def _usable(vector: Column) -> Column:
    """True for vectors that have a direction: finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, limit: float = 0.93, cells: int = 4) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors of one label and length link at a cosine of ``limit`` or more, computed in doubles; no other pair does.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest ``vec_id`` reachable
    over links, itself included, and ``kept`` marks the row that bears it.  Equal vectors are searched once and count in full.

    Rows whose vector is NULL, zero or holds NULL, NaN or infinite numbers, or whose label is NULL, link with
    nothing.  An empty table gives an empty result; other columns are ignored.  Each vector starts in ``cells``
    cells; while an audit finds less than ``RECALL`` of the links, their number doubles.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), vector.alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("label").isNotNull() & _usable(F.col("vector")), F.sha2(F.to_json(F.struct("label", "vector")), 256)))
    rows = stored(rows, "vectors")
    same = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.min_by(F.struct("label", "vector"), "vec_id").alias("v"))
    nodes = stored(same.select("key", "node", "copies", "v.*", F.size("v.vector").alias("size")), "distinct-vectors")
    while True:
        members = stored(_in_blocks(stored(_dealt(nodes, cells), "dealt-vectors")), "cell-members")
        found = stored(_search(members, stored(_graph(members), "graph"), limit), "found")
        if cells >= 64 or _recall(nodes, found, limit) >= RECALL:
            break
        cells *= 2
    reach = connected_components(found.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = nodes.select("key", "node", "copies").join(links, "node", "left").join(reach, "node", "left")
    classes = stored(classes.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "vector-classes")
    joined = rows.select("vec_id", "key").join(classes, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def deduplicated_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among the embeddings of a stored corpus, at a cosine of 0.93."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), limit=0.93)
