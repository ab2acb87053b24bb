"""All pairs of similar vectors, with cover trees.

A cover tree holds vectors in nested levels.  Each level's nodes lie further
apart than its radius, the radius halves from level to level, and a node covers
everything below it.  Two trees are walked together: a pair of nodes that is
too far apart, less both radii, can't hold a link and is dropped; a pair whose
vectors must all be similar is counted as a whole; other pairs are split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.llm.common import stored
from linkdex.llm.links import connected
from linkdex.llm.vectors import packed, usable, values

BLOCK_ROWS = 2048
MAX_PIVOTS = 256
_SLACK = 1e-7  # of distances, so that rounding never decides a pair


@dataclass
class CoverTree:
    """Nodes by level, coarse to fine.  ``centre[l]`` holds the row of every
    node's own vector, ``radius[l]`` how far its vectors reach, ``parent[l]``
    its node one level up.  In the last level every vector is a node."""

    centre: list[np.ndarray]
    radius: list[np.ndarray]
    parent: list[np.ndarray]
    members: list[np.ndarray]  # node of every row, by level


def cover_tree(x: np.ndarray, finest: float) -> CoverTree:
    """Tree over unit vectors; levels start at radius 1 and halve down to ``finest``."""
    n = len(x)
    node = np.zeros(n, np.int64)
    centres, radii, parents, members = [np.array([0])], [], [np.array([0])], [node]
    reach = 1.0
    while reach >= finest and len(centres[-1]) < n:
        own, nodes, above = np.full(n, -1), [], []
        for parent, first in enumerate(centres[-1]):
            rows = np.flatnonzero(members[-1] == parent)
            # A node stays a node on all finer levels; the rest of its rows
            # join it or open nodes of their own.
            centre = first
            while len(rows):
                near = np.sqrt(np.maximum(2 - 2 * (x[rows] @ x[centre]), 0)) <= reach
                near |= rows == centre
                own[rows[near]] = len(nodes)
                nodes.append(centre)
                above.append(parent)
                rows = rows[~near]
                centre = rows[0] if len(rows) else -1
        centres.append(np.array(nodes))
        parents.append(np.array(above))
        members.append(own)
        reach /= 2
    if len(centres[-1]) < n:
        centres.append(np.arange(n))
        parents.append(members[-1])
        members.append(np.arange(n))
    for centre, member in zip(centres, members):
        away = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", x, x[centre[member]]), 0))
        radius = np.zeros(len(centre))
        np.maximum.at(radius, member, away)
        radii.append(np.where(np.bincount(member, minlength=len(centre)) > 1, radius + _SLACK, 0))
    return CoverTree(centres, radii, parents, members)


def linked_rows(
    x: np.ndarray, y: np.ndarray, x_count: np.ndarray, y_count: np.ndarray, cosine: float, same: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two blocks of unit vectors that stand for ``x_count`` and
    ``y_count`` copies each.

    Returns how many copies every row of ``x`` and of ``y`` is linked to, and a
    local component number for all rows of ``x``, then of ``y``.  With ``same``
    the blocks are one; then only the numbers of ``x`` count, and no row is
    linked to itself.
    """
    far = np.sqrt(2 - 2 * cosine)
    a, b = cover_tree(x, far / 4), cover_tree(y, far / 4)
    x_links, y_links = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    ends = []
    i, j = np.array([0]), np.array([0])
    levels = max(len(a.centre), len(b.centre))
    for level in range(levels):
        la, lb = min(level, len(a.centre) - 1), min(level, len(b.centre) - 1)
        if level:
            i, j = _children(i, j, a.parent[la] if level == la else None, b.parent[lb] if level == lb else None)
        if not len(i):
            break
        dots = np.concatenate(
            [np.einsum("ij,ij->i", x[a.centre[la][i[s : s + 65536]]], y[b.centre[lb][j[s : s + 65536]]]) for s in range(0, len(i), 65536)]
        )
        away, reach = np.sqrt(np.maximum(2 - 2 * dots, 0)), a.radius[la][i] + b.radius[lb][j]
        last = level == levels - 1
        whole = dots >= cosine if last else (away + reach <= far - _SLACK)
        if whole.any():
            wi, wj = i[whole], j[whole]
            a_size = np.bincount(a.members[la], x_count, len(a.centre[la])).astype(np.int64)
            b_size = np.bincount(b.members[lb], y_count, len(b.centre[lb])).astype(np.int64)
            to_a = np.bincount(wi, b_size[wj], len(a_size)).astype(np.int64)
            to_b = np.bincount(wj, a_size[wi], len(b_size)).astype(np.int64)
            x_links += to_a[a.members[la]]
            y_links += to_b[b.members[lb]]
            # All rows below two fully linked nodes hang together through both centres.
            ends.append(np.column_stack((a.centre[la][wi], len(x) + b.centre[lb][wj])))
            for tree, depth, hit, shift in ((a, la, wi, 0), (b, lb, wj, len(x))):
                rows = np.flatnonzero(np.isin(tree.members[depth], hit))
                ends.append(np.column_stack((rows, tree.centre[depth][tree.members[depth][rows]])) + shift)
        keep = ~whole & (away <= far + reach + _SLACK)
        i, j = i[keep], j[keep]
    if same:
        x_links -= x_count  # every row is similar to itself
        ends.append(np.column_stack((np.arange(len(x)), len(x) + np.arange(len(x)))))
    return x_links, y_links, _components(len(x) + len(y), np.concatenate(ends) if ends else np.empty((0, 2), np.int64))


def _children(i: np.ndarray, j: np.ndarray, up_a: np.ndarray | None, up_b: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Replace each node pair by the pairs of its nodes' children."""
    for parents, first in ((up_a, True), (up_b, False)):
        if parents is None:
            continue
        order = np.argsort(parents, kind="stable")
        bounds = np.searchsorted(parents[order], np.arange(parents.max() + 2))
        of = i if first else j
        counts = bounds[of + 1] - bounds[of]
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        children = order[np.repeat(bounds[of], counts) + at]
        i, j = (children, np.repeat(j, counts)) if first else (np.repeat(i, counts), children)
    return i, j


def _components(n: int, ends: np.ndarray) -> np.ndarray:
    """Smallest row that each row is connected to."""
    label = np.arange(n)
    while len(ends):
        low = np.minimum(label[ends[:, 0]], label[ends[:, 1]])
        new = label.copy()
        np.minimum.at(new, label[ends[:, 0]], low)
        np.minimum.at(new, label[ends[:, 1]], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def link_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98
) -> DataFrame:
    """Links of at least ``cosine`` between vectors of one label.

    Returns ``key``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key that links lead to) and ``kept`` (the
    vector is that one).  Vectors with a null label, and vectors that are null,
    empty, all zero or hold null or non-finite numbers, have no link.  Only
    vectors of equal length are compared.  Rows that repeat a key are one
    vector, the smallest among them.

    Equal vectors are compared once.  The others are dealt to cells around a
    few sampled pivots, and pairs of cells that lie too far apart are dropped
    before any vector is read.
    """
    spark = vectors.sparkSession
    one = vectors.groupBy(F.col(key).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label).alias("label"), F.col(vector).alias("v"))).alias("row")
    )
    one = stored(one.select("id", "row.*").withColumn("v", F.when(usable("v"), F.transform("v", lambda x: x.cast("double")))), "vectors")
    fit = one.filter(F.col("label").isNotNull() & F.exists("v", lambda x: x != 0))
    texts = stored(fit.groupBy("label", "v").agg(F.min("id").alias("id"), F.count("id").alias("copies")), "distinct-vectors")
    texts = texts.withColumn("length", F.size("v"))

    largest = texts.groupBy("label", "length").count().agg(F.max("count")).first()[0] or 0
    wanted = min(MAX_PIVOTS, -(-largest // BLOCK_ROWS)) or 1
    sample = texts.orderBy(F.xxhash64("id"), "id").limit(wanted).select("v").collect()
    pivots = [_unit(np.array([r["v"]]))[0] for r in sample]

    @F.arrow_udf("struct<cell: int, away: double>")
    def cell(column: pa.Array) -> pa.Array:
        best, away = np.zeros(len(column), np.int32), np.full(len(column), 2.0)
        for row, v in enumerate(column):
            own = _unit(values(v)[None, :])[0]
            for number, pivot in enumerate(pivots):
                if len(pivot) == len(own) and (d := np.sqrt(max(2 - 2 * float(own @ pivot), 0))) < away[row]:
                    best[row], away[row] = number, d
        return pa.StructArray.from_arrays([pa.array(best), pa.array(away)], names=["cell", "away"])

    placed = stored(texts.withColumn("at", cell("v")).select("*", "at.*").drop("at"), "placed-vectors")
    groups = ["label", "length", "cell"]
    parts = placed.groupBy(*groups).agg(F.ceil(F.count("id") / BLOCK_ROWS).cast("int").alias("parts"))
    blocked = placed.join(parts, groups).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    block = F.struct("cell", "part")
    blocks = stored(packed(blocked.withColumn("block", block), ["label", "length", "block"], ["id", "copies", "away"], "v"), "vector-blocks")

    gaps = [[2.0 * (len(p) != len(q)) or float(np.sqrt(max(2 - 2 * float(p @ q), 0))) for q in pivots] for p in pivots]
    gap = spark.createDataFrame(
        [(i, j, g) for i, row in enumerate(gaps) for j, g in enumerate(row)] or [(0, 0, 0.0)], "cell_a int, cell_b int, gap double"
    )
    edge = blocks.select("label", "length", "block", F.array_max("away").alias("reach"))
    a, b = edge.alias("a"), edge.alias("b")
    close = (
        a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.length") == F.col("b.length")) & (F.col("a.block") <= F.col("b.block")))
        .join(F.broadcast(gap), (F.col("cell_a") == F.col("a.block.cell")) & (F.col("cell_b") == F.col("b.block.cell")))
        .filter(F.col("gap") <= F.col("a.reach") + F.col("b.reach") + float(np.sqrt(2 - 2 * cosine)) + _SLACK)
        .select("a.label", "a.length", F.col("a.block").alias("block"), F.col("b.block").alias("other"))
    )
    theirs = blocks.select("label", "length", F.col("block").alias("other"), F.col("id").alias("id_b"), F.col("copies").alias("copies_b"), F.col("v").alias("v_b"))
    pairs = close.join(blocks, ["label", "length", "block"]).join(theirs, ["label", "length", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, same, *cells in zip(*batch.columns):
                ids_a, copies_a, v_a, ids_b, copies_b, v_b = map(values, cells)
                x, y = (_unit(v.reshape(-1, length.as_py())) for v in (v_a, v_b))
                links_a, links_b, root = linked_rows(x, y, copies_a, copies_b, cosine, same.as_py())
                ids, links = np.concatenate((ids_a, ids_b)), np.concatenate((links_a, links_b))
                rows = np.arange(len(ids_a) if same.as_py() else len(ids))
                rows = rows[(links[rows] > 0) | (root[rows] != rows)]
                yield pa.record_batch([pa.array(ids[rows]), pa.array(links[rows]), pa.array(ids[root[rows]])], names=["id", "links", "other"])

    found = stored(
        pairs.select("length", F.expr("block = other"), "id", "copies", "v", "id_b", "copies_b", "v_b")
        .repartition(spark.sparkContext.defaultParallelism * 2)
        .mapInArrow(compare, "id long, links long, other long"),
        "vector-links",
    )
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (
        texts.join(totals, "id", "left")
        .join(connected(found.select("id", "other")), "id", "left")
        .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    every = one.join(result, ["label", "v"], "left")
    component = F.coalesce("component", "id")
    return every.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows at length 1; scaled first, so that tiny and huge numbers survive."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))
