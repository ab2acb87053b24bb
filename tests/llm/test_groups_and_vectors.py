"""Near-duplicates, vector links and vector search against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from linkdex.llm.links import connected
from linkdex.llm.near_duplicates import near_duplicate_groups
from linkdex.llm.vector_links import link_vectors
from linkdex.llm.vector_search import nearest_vectors
from tests.llm.conftest import docs_df, prose


def lowest(n: int, linked) -> list[int]:
    label = list(range(n))
    while True:
        new = [min(label[j] for j in range(n) if j == i or linked(i, j)) for i in range(n)]
        if new == label:
            return label
        label = new


def test_groups_match_all_pairs(spark):
    r = random.Random(5)
    texts = []
    for base in range(12):
        words = prose(base, 120).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(r.choice([0, 1, 2, 3, 5, 9])):
                copy[r.randrange(len(copy))] = prose(r.random(), 1)
            texts.append(" ".join(copy))
    shared = prose("shared", 60)  # a passage in texts that differ otherwise
    texts += [f"{shared} {prose(('own', i), 60)}" for i in range(20)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = lowest(len(texts), lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    found = near_duplicate_groups(docs_df(spark, [(i, t, "en", "s") for i, t in enumerate(texts)]))
    assert dict(found.collect()) == dict(enumerate(expected))


def test_quotes_and_scripts_without_blanks(spark):
    """Made-up texts that differ in quotation marks or in one of 600 characters."""
    said = " ".join(f"'{w}'" if i % 3 else w for i, w in enumerate(prose(7, 80).split()))
    r = random.Random(8)
    signs = "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(600))
    other = "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(600))
    texts = [said, said.replace("'", "\u2019"), said.replace("'", "\u201c"), signs, signs[:300] + "\u4e00" + signs[301:], other]
    found = near_duplicate_groups(docs_df(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    assert dict(found.collect()) == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5}


def test_groups_of_odd_rows(odd_docs):
    groups = dict(near_duplicate_groups(odd_docs).collect())
    assert groups == {i: 5 if i in (5, 6, 7) else i for i in range(1, 11)} | {3: 3}
    assert near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 102), (7, 7)]
    found = dict(connected(spark.createDataFrame(pairs, "id long, other long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, id int, links string")


def near_vectors(seed: int) -> list[np.ndarray]:
    r = np.random.default_rng(seed)
    centres = r.normal(size=(12, 16))
    return [np.float32(centres[r.integers(12)] + r.normal(size=16) * r.choice([0.0, 0.08, 0.15, 0.3])) for _ in range(300)]


ODD = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]


def test_links_match_all_pairs(spark):
    vectors, labels = near_vectors(1), [i % 3 if i % 50 else None for i in range(300)]
    rows = [(i, v.tolist(), k, 1, "x") for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(1000 + i, v, 1, 1, "x") for i, v in enumerate(ODD)]
    found = {r["vec_id"]: r for r in link_vectors(vectors_df(spark, rows + odd + rows[:5])).collect()}
    x = np.array(vectors, dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.98

    def linked(i, j):
        return i != j and labels[i] is not None and labels[i] == labels[j] and near[i, j]

    expected = lowest(300, linked)
    assert len(found) == 307
    for i in range(300):
        links = sum(linked(i, j) for j in range(300))
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (links, expected[i], expected[i] == i)
    assert all(r["n_links"] == 0 and r["kept"] for i, r in found.items() if i >= 1000)


def test_search_matches_all_scores(spark):
    vectors = near_vectors(2)
    rows = [(i, v.tolist(), 0, 1, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, 1, 1, "x") for i, v in enumerate(ODD[:-1])]
    found = {}
    for r in nearest_vectors(vectors_df(spark, rows + rows[:3]), F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(64 * np.array(vectors + [np.zeros(16)], dtype=float)).astype(int)
    ids = [*range(300), 1002]
    expected = {
        q: sorted(((i, int(v @ whole[q])) for i, v in zip(ids, whole) if i != q), key=lambda p: (-p[1], p[0]))[:7] for q in range(0, 300, 20)
    }
    assert found == expected


def test_empty_vector_tables(spark):
    empty = vectors_df(spark, [])
    assert link_vectors(empty).count() == 0
    assert nearest_vectors(empty, F.lit(True)).count() == 0
