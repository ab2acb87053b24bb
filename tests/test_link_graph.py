"""The resolved link graph and what is built on it, against plain Python."""

from __future__ import annotations

import itertools
import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from linkdex.operators import link_graph as LG
from linkdex.operators import link_paths as LP
from tests.conftest import lines_df

NAMESPACES = [("Category", 14, "Category", False), ("WP", 4, "Project", False), ("d", None, None, False)]
CONTROL = "".join(map(chr, range(33)))


def revision(title: str, text: str, rev: int = 1, day: int = 1) -> str:
    stamp = f"2025-01-{day:02d}T00:00:00Z"
    return f"<title>{title}</title><revision><id>{rev}</id><timestamp>{stamp}</timestamp><text>{text}</text></revision>"


def name(text: str, prefixes: dict) -> str:
    text = text.split("|")[0].split("#")[0].replace("_", " ").strip(CONTROL)
    prefix, colon, rest = text.partition(":")
    if colon and prefix in prefixes:
        return f"{prefixes[prefix] or prefix}:{rest}"
    return text[:1].upper() + text[1:]


def links(text: str) -> list[str]:
    found = (x.replace("[[", "").strip(CONTROL) for x in re.findall(r"(?s)\[\[(.*?)\]\]", text))
    return [x for x in found if x]


class Model:
    """The link graph of a list of (dump_file, line_no, line)."""

    def __init__(self, rows, prefixes):
        newest = {}
        for file, number, line in rows:
            title = re.search(r"(?s)<title.*?>(.*?)</title>", line or "")
            rev = re.search(r"(?s)<revision>.*?<id>(.*?)</id>", line or "")
            stamp = re.search(r"(?s)<timestamp>(.*?)</timestamp>", line or "")
            if title and rev and stamp and name(title[1], prefixes):
                key = (stamp[1], int(rev[1]), file, number)
                page = name(title[1], prefixes)
                newest[page] = max(newest.get(page, (key, line)), (key, line))
        self.redirects, self.names = {}, {}
        for page, (_, line) in newest.items():
            body = re.search(r"(?s)<text.*?>(.*?)</text>", line)
            inside = [name(x, prefixes) for x in links(body[1])] if body else []
            inside = [x for x in inside if x]
            if body and body[1][:9].upper() == "#REDIRECT" and inside:
                self.redirects[page] = inside[0]
            else:
                self.names[page] = [x for x in (name(y, prefixes) for y in links(line)) if x]
        self.loops = {p for p in self.redirects if self.end(self.redirects[p], p) == p}
        self.links = {p: [e for x in found if (e := self.end(x)) is not None] for p, found in self.names.items()}
        self.edges = {}
        for page, found in self.links.items():
            for dst in found:
                self.edges[page, dst] = self.edges.get((page, dst), 0) + 1

    def end(self, page, stop=None):
        seen = set()
        while page in self.redirects and page not in seen:
            if page == stop:
                return page
            seen.add(page)
            page = self.redirects[page]
        return None if page in self.redirects else page

    def edge_rows(self):
        return [(*e, n, e[1] in self.redirects or e[1] in self.names) for e, n in self.edges.items()]

    def clicks(self, target):
        distance, edge = {target: (0, None)}, [target]
        for d in itertools.count(1):
            found = {}
            for src, dst in self.edges:
                if dst in edge and src not in distance:
                    found[src] = min(found.get(src, dst), dst)
            if not found:
                return [(p, *distance.get(p, (None, None))) for p in self.names]
            distance |= {p: (d, n) for p, n in found.items()}
            edge = set(found)

    def hubs(self):
        edges = [e for e in self.edges if e[0] != e[1]]
        nodes = {x for e in edges for x in e}
        hub = authority = dict.fromkeys(nodes, 1.0)
        for _ in range(10):
            authority, hub = (self.step(edges, hub, authority, 0), None)
            hub = self.step(edges, authority, authority, 1)
        return [(n, hub[n], authority[n]) for n in nodes]

    @staticmethod
    def step(edges, scores, nodes, source):
        new = dict.fromkeys(nodes, 0.0)
        for e in edges:
            new[e[1 - source]] += scores[e[source]]
        length = math.sqrt(sum(x * x for x in new.values()))
        return {n: x / length for n, x in new.items()}

    def related(self):
        near, linking = {}, {}
        for found in self.links.values():
            for x in set(found):
                linking[x] = linking.get(x, 0) + 1
            pairs = {(a, b) for i, a in enumerate(found) for b in found[max(0, i - 10) : i + 11] if a != b}
            for pair in pairs:
                near[pair] = near.get(pair, 0) + 1
        rows = []
        for (a, b), n in near.items():
            if n >= 2:
                rows.append((a, b, n, n / math.sqrt(linking[a] * linking[b])))
        rows.sort(key=lambda r: (r[0], -round(r[3], 9), r[1]))
        return [
            (page, i, *r[1:])
            for page, group in itertools.groupby(rows, lambda r: r[0])
            for i, r in enumerate(itertools.islice(group, 10), 1)
        ]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dump(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    rows = duckdb.sql(f"SELECT DISTINCT dump_file, line_no, line FROM '{folder}/dump_lines.parquet'").fetchall()
    prefixes = dict(duckdb.sql(f"SELECT prefix, canonical FROM '{folder}/namespaces.parquet'").fetchall())
    return folder, Model(rows, prefixes)


@pytest.fixture(scope="module")
def graph(spark, run_dir):
    """Chains, loops and odd names, made up for the test."""
    chain = [revision(f"r{i}", f"#redirect [[R{i + 1}|x]]") for i in range(37)]
    lines = [
        *chain,
        revision("R37", "the end [[a_b#part|label]] [[WP:Rules]] [[d:|hub]] [[#part]] [[ ]]"),
        revision("A b", "old [[Gone]]", rev=9, day=1),
        revision("a_b", "new [[r0]] [[R5]] [[A b]]", rev=2, day=2),
        revision("Self", "#REDIRECT [[self]]"),
        revision("Round", "#REDIRECT [[Robin]]"),
        revision("Robin", "#REDIRECT [[There]]"),
        revision("There", "#REDIRECT [[Round]]"),
        revision("Lost", "#REDIRECT [[Round]]"),
        revision("Project:Rules", "#REDIRECT none"),
        revision("Reader", "[[Lost]] [[Self]] [[There]] [[Category:Books]]"),
        revision("Missing", "#Redirect [[Nowhere]]"),
        revision("Seeker", "[[Missing]] [[missing]]"),
        revision("_ ", "[[Reader]]"),
        "<title>No revision</title><text>[[Reader]]</text>",
        None,
    ]
    spaces = spark.createDataFrame(NAMESPACES, "prefix string, ns_id int, canonical string, is_content boolean")
    return LG.resolve_link_graph(spark, lines_df(spark, lines), spaces, f"{run_dir}/graph")


def test_long_redirect_chains_and_loops(graph):
    assert {r.page for r in graph.loops.collect()} == {"Self", "Round", "Robin", "There"}
    ends = {r.page: r.end for r in graph.redirects.collect()}
    assert all(ends[f"R{i}"] == "R37" for i in range(37))
    assert ends["Lost"] is None and ends["Missing"] == "Nowhere"
    assert sorted(map(tuple, graph.edges.collect())) == [
        ("A b", "A b", 1, True),
        ("A b", "R37", 2, True),
        ("R37", "A b", 1, True),
        ("R37", "Project:Rules", 1, True),
        ("R37", "d:", 1, False),
        ("Reader", "Category:Books", 1, False),
        ("Seeker", "Nowhere", 2, False),
    ]


def test_a_long_path_and_an_unlinked_target(spark):
    edges = spark.createDataFrame([(f"p{i:02}", f"p{i + 1:02}") for i in range(25)] + [("p24", "p24")], "src string, dst string")
    pages = spark.createDataFrame([(f"p{i:02}",) for i in range(25)], "page string")
    got = {r.page: (r.clicks, r.next_page) for r in LP.clicks_to_target(pages, edges, "p25").collect()}
    assert got == {f"p{i:02}": (25 - i, f"p{i + 1:02}") for i in range(25)}
    alone = {r.page: r.clicks for r in LP.clicks_to_target(pages, edges, "p00").collect()}
    assert alone == {f"p{i:02}": None if i else 0 for i in range(25)}


def test_no_links(spark):
    edges = spark.createDataFrame([("a", "a")], "src string, dst string")
    assert LP.hubs_and_authorities(edges).collect() == []
    assert LP.related_pages(spark.createDataFrame([], "src string, pos int, dst string")).collect() == []


def test_tasks_follow_the_number_of_links(spark, monkeypatch):
    monkeypatch.setattr(LP, "TASK_LINKS", 5)
    links = spark.createDataFrame([(f"p{i % 50}", i, f"n{i % 7}") for i in range(500)], "src string, pos int, dst string")
    near = LP.names_nearby(links, 10)
    assert near.select(F.spark_partition_id()).distinct().count() > 30
