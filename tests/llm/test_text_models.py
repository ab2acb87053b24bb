"""Language, toxicity and quality models: held-out accuracy and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkdex.llm.language_id import UNKNOWN, LanguageModel, fit_language_model, identify_language
from linkdex.llm.quality import fit_lasso, fit_quality, score_quality, tree_rules
from linkdex.llm.toxicity import fit_toxicity, score_toxicity, train_machine
from tests.llm.conftest import docs_df, prose

# Three invented languages of 80 words each.
WORDS = {k: prose(k, 80, letters).split() for k, letters in {"aa": "abcdefg", "bb": "defghij", "cc": "opqrstu"}.items()}


@pytest.fixture(scope="module")
def spoken(spark):
    r, names = random.Random(1), sorted(WORDS)
    rows = [(i, " ".join(r.choices(WORDS[names[i % 3]], k=200)), names[i % 3], "s") for i in range(150)]
    return docs_df(spark, rows)


def test_languages_are_told_apart_on_unseen_texts(spoken):
    model = fit_language_model(spoken.filter("doc_id < 100"))
    found = identify_language(spoken.filter("doc_id >= 100"), model)
    assert found.filter("lang_pred = lang and accepted and score > 0.9").count() >= 48


def test_language_of_odd_rows(spoken, odd_docs):
    rows = identify_language(odd_docs, fit_language_model(spoken)).collect()
    unknown = {r["doc_id"] for r in rows if r["lang_pred"] == UNKNOWN}
    assert len(rows) == 11 and unknown == {1, 2, 3}
    assert all(not r["accepted"] and r["score"] == 0 for r in rows if r["doc_id"] in unknown)


def test_languages_with_only_long_or_only_brief_texts(spark):
    r = random.Random(4)
    words = {k: ["".join(r.choices(letters, k=9)) for _ in range(60)] for k, letters in {"aa": "abcdefghijklmn", "cc": "mnopqrstuvwxyz"}.items()}
    rows = [(i, " ".join(r.choices(words["aa"], k=3000)), "aa", "s") for i in range(19)]
    rows += [(100 + i, r.choice(words["cc"]), "cc", "s") for i in range(190)]
    model = fit_language_model(docs_df(spark, [*rows, (999, "12 34", "numbers", None)]))
    assert set(model.dictionaries) == {"aa", "cc"}
    texts = [" ".join(r.choices(words[k], k=50)) for k in ("aa", "cc")] + ["²", "½ ² ①", "١٢"]
    found = identify_language(docs_df(spark, [(i, t, None, None) for i, t in enumerate(texts)]), model)
    assert [r["lang_pred"] for r in found.collect()] == ["aa", "cc", UNKNOWN, UNKNOWN, UNKNOWN]


def test_no_language_is_known_without_rows(spark, odd_docs):
    model = fit_language_model(odd_docs.limit(0))
    assert model == LanguageModel({})
    assert identify_language(odd_docs, model).select("lang_pred").distinct().collect() == [(UNKNOWN,)]


def test_a_tie_between_languages_is_rejected(spark):
    model = LanguageModel({"x": b" same words ", "y": b" same words "})
    row = identify_language(docs_df(spark, [(1, "same words", None, None)]), model).first()
    assert (row["lang_pred"], row["accepted"]) == ("x", False)


def test_pairs_of_terms_decide_where_single_terms_do_not():
    """Toxic only where both terms meet: no sum of weights separates this."""
    rows = [np.array(r, dtype=np.int64) for r in ([0], [1], [0, 1], [2]) for _ in range(60)]
    y = np.array([0] * 120 + [1] * 60 + [0] * 60)
    bias, w, v = train_machine(rows, y, 3, epochs=200)
    both = bias + w[0] + w[1] + v[0] @ v[1]
    assert both > 0 > max(bias + w[0], bias + w[1])


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: the word 'grubby' marks toxic ones, symbols bad ones."""
    r, rows, labels = random.Random(3), [], []
    for i in range(300):
        toxic, good = i % 4 == 0, i % 3 != 0
        words = prose(i, 40).split()
        if toxic:
            words.insert(r.randrange(40), "grubby")
        rows.append((i, " ".join(words if good else [w + "%%%" for w in words]), "en", "s"))
        labels.append((i, int(good), int(toxic)))
    return docs_df(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("fit", "score", "label"), [(fit_toxicity, score_toxicity, "toxic"), (fit_quality, score_quality, "quality")])
def test_labels_are_predicted_on_unseen_texts(labelled, odd_docs, fit, score, label):
    docs, labels = labelled
    model = fit(docs, labels.filter("doc_id % 5 != 0"))
    unseen = score(docs.filter("doc_id % 5 = 0"), model).join(labels, "doc_id")
    right = unseen.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= 0.9
    odd = score(odd_docs, model).collect()
    assert len(odd) == 11 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in odd)


@pytest.mark.parametrize(("fit", "score"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)])
def test_models_without_labels_still_score(labelled, odd_docs, fit, score):
    docs, labels = labelled
    scores = {r["score"] for r in score(odd_docs, fit(docs, labels.limit(0))).collect()}
    assert len(scores) == 1 and abs(scores.pop() - 0.5) < 1e-9


def test_tree_paths_become_rules():
    printed = "Tree\n  If (feature 1 <= 0.5)\n   If (feature 0 > 2.0)\n    Predict: 1.0\n   Else (feature 0 <= 2.0)\n    Predict: 0.0\n  Else (feature 1 > 0.5)\n   Predict: 0.0\n"
    low, high = (1, "<=", 0.5), (1, ">", 0.5)
    assert tree_rules(printed) == {(low,), (high,), ((0, ">", 2.0), low), ((0, "<=", 2.0), low)}


def test_lasso_drops_useless_rules():
    r = np.random.default_rng(1)
    x = r.integers(0, 2, (500, 6)).astype(float)
    _, w = fit_lasso(x, x[:, 2], 0.02)
    assert w[2] > 1 and np.count_nonzero(w) == 1
