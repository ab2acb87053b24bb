"""Source mixing and sampled segmentations."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkdex.llm.arrays import mixed
from linkdex.llm.mixing import fit_budget, mix_sources, take_mix
from linkdex.llm.segmentation import decode_pieces, load_vocabulary, sample_segmentations, segment_texts
from tests.llm.conftest import docs_df, prose


def test_budget_is_met_when_some_subset_meets_it():
    sizes, counts = np.array([3, 7, 50, 1000]), np.array([4, 5, 3, 2])
    sums = {3 * a + 7 * b + 50 * c + 1000 * d for a in range(5) for b in range(6) for c in range(4) for d in range(3)}
    for budget in range(0, 2300, 13):
        take = fit_budget(sizes, counts, budget, 1)
        assert (take <= counts).all() and (take >= 0).all()
        left = budget - int((sizes * take).sum())
        assert left == min(budget - s for s in sums if s <= budget)


def test_sources_come_near_their_targets(spark, odd_docs):
    rows = [(i, prose(i, 5 + i % 90), "en", "ab"[i % 5 > 0]) for i in range(400)]
    docs = docs_df(spark, rows)
    mix = mix_sources(docs)
    by_source = mix.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("size").alias("size"), F.sum("taken").alias("taken"), F.first("target").alias("target")
    )
    got = {r["source"]: r for r in by_source.collect()}
    total = sum(r["size"] for r in got.values())
    a = min(2 * got["a"]["size"], 1.5 * total * 5 / 7)
    assert got["a"]["target"] == pytest.approx(a)
    assert got["b"]["target"] == pytest.approx(1.5 * total - a)
    assert all(abs(r["taken"] - r["target"]) <= 1 for r in got.values())
    assert mix.filter("taken not in (0, size, 2 * size)").count() == 0
    assert sorted(mix.collect()) == sorted(mix_sources(docs.repartition(7)).collect())
    taken = take_mix(docs, mix)
    assert taken.columns == docs.columns
    assert taken.count() == mix.filter("size > 0").agg(F.sum(F.expr("taken / size"))).first()[0]
    odd = {r["doc_id"]: r for r in mix_sources(odd_docs).collect()}
    assert len(odd) == 10 and odd[1]["size"] == odd[2]["size"] == 0 and odd[8]["size"] == 1
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return load_vocabulary()


def all_segmentations(text: bytes, vocabulary) -> dict[tuple[int, ...], float]:
    known = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.log_weight[i] > -math.inf and p}

    def paths(rest):
        if not rest:
            yield (), 1.0
        for k in range(1, len(rest) + 1):
            piece = known.get(rest[:k])
            if piece is not None and b" " not in rest[1:k]:
                for ids, weight in paths(rest[k:]):
                    yield (piece, *ids), weight * math.exp(vocabulary.log_weight[piece])

    found = dict(paths(b" " + text))
    total = sum(found.values())
    return {k: v / total for k, v in found.items()}


def test_samples_follow_the_exact_distribution(vocabulary):
    n, chance = 20_000, all_segmentations(b"the cat", vocabulary)
    rows = sample_segmentations(pa.array(["the cat"] * n), mixed(np.arange(n)), vocabulary, 3)
    drawn = [[tuple(int(i) for i in s[0]) for s in row] for row in rows]
    assert all(len(set(row)) == 3 for row in drawn)
    first, pairs = Counter(r[0] for r in drawn), Counter((r[0], r[1]) for r in drawn)
    a, b = sorted(chance, key=chance.get)[-2:]
    assert first[b] / n == pytest.approx(chance[b], abs=0.02)
    assert pairs[b, a] / first[b] == pytest.approx(chance[a] / (1 - chance[b]), abs=0.02)
    assert math.exp(rows[0][0][1]) == pytest.approx(chance[drawn[0][0]])
    # Weighted by inclusion, a sample's probabilities add up to 1 on average.
    assert np.mean([sum(math.exp(s[1] - s[2]) for s in row) for row in rows]) == pytest.approx(1, abs=0.02)


def test_every_segmentation_decodes_to_its_text(odd_docs, vocabulary):
    found = segment_texts(odd_docs, vocabulary, samples=3)
    each = found.select("doc_id", "text", F.posexplode("segmentations").alias("place", "one"))
    decoded = each.withColumn("decoded", decode_pieces(F.col("one.ids"), vocabulary))
    assert decoded.filter("not decoded <=> text").count() == 0
    counts = dict(each.groupBy("doc_id").agg(F.countDistinct("one.ids")).collect())
    assert counts == {2: 1, 6: 3} | {i: 3 for i in (3, 4, 5, 7, 8, 9, 10)} and found.count() == 11
    again = segment_texts(odd_docs.repartition(5), vocabulary, samples=3)
    assert again.select("doc_id", "segmentations").exceptAll(found.select("doc_id", "segmentations")).count() == 0
    assert segment_texts(odd_docs.limit(0), vocabulary).count() == 0
