"""Groups of pages that reach one another, against plain reachability."""

from __future__ import annotations

import random

import pytest

from linkdex.operators import strong_groups as SG
from tests.conftest import assert_same_rows


def reachable(start, links):
    seen, todo = {start}, [start]
    while todo:
        for page in links.get(todo.pop(), ()):
            if page not in seen:
                seen.add(page)
                todo.append(page)
    return seen


def expected(pages, edges):
    links = {}
    for src, dst in edges:
        links.setdefault(src, set()).add(dst)
    reach = {p: reachable(p, links) for p in pages}
    group = {p: min(q for q in reach[p] if p in reach[q]) for p in pages}
    size = {g: sum(x == g for x in group.values()) for g in set(group.values())}
    core = min(size, key=lambda g: (-size[g], g)) if size else None
    return [(p, group[p], size[group[p]], core in reach[p], p in reach[core]) for p in pages]


def grouped(spark, pages, edges):
    rows = spark.createDataFrame([(p,) for p in pages], "page string")
    return SG.strongly_connected_pages(rows, spark.createDataFrame(edges, "src string, dst string")).collect()


def test_groups_match_reachability(spark):
    rng = random.Random(1)
    cycle = [f"c{(i * 37) % 60:02}" for i in range(60)]  # names in no order
    numbered = [f"p{i:02}" for i in range(50)]
    edges = [
        *zip(cycle, cycle[1:] + cycle[:1]), ("in", "c05"), ("c09", "out"), ("out", "out"),
        # Two groups of one size, a chain with two short cycles, repeated links.
        ("d", "é"), ("é", "d"), ("b", "a"), ("a", "b"), ("b", "d"), ("a", "b"),
        *zip("stuvwx", "tuvwxy"), ("v", "u"), ("x", "w"),
        *((rng.choice(numbered), rng.choice(numbered)) for _ in range(70)),
    ]
    pages = sorted({p for edge in edges for p in edge} | {"apart"})
    assert_same_rows(grouped(spark, pages, edges), expected(pages, edges))


@pytest.mark.parametrize("pages", [["b", "a"], []])
def test_pages_without_links(spark, pages):
    assert_same_rows(grouped(spark, pages, []), expected(pages, []))


def test_rounds_move_no_names(spark, monkeypatch):
    stored, write = [], SG.storage.materialize
    monkeypatch.setattr(SG.storage, "materialize", lambda s, df, name: stored.append((name, df.dtypes)) or write(s, df, name))
    edges = [("b", "a"), ("a", "b"), ("b", "c")]
    assert_same_rows(grouped(spark, ["b", "a", "c"], edges), expected(["b", "a", "c"], edges))
    rounds = [dtypes for name, dtypes in stored if name in ("first-ends", "open-links")]
    assert rounds and not any(kind == "string" for dtypes in rounds for _, kind in dtypes)
