"""A quality classifier made of readable rules.

Shallow trees over text statistics propose rules ("few symbols and long
lines"), a lasso keeps the few that help, and the result is one Spark column
expression, so scoring runs inside the scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkdex.llm.arrays import runs, span_hashes, text_bytes, word_spans
from linkdex.llm.common import labelled_sample, stored

Condition = tuple[int, str, float]  # statistic, "<=" or ">", bound
_SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


# What a rule may look at, in this order.
STATISTICS = (
    "log_words",
    "bytes_per_word",
    "symbols_per_word",
    "exclamations_per_word",
    "sentence_ends_per_word",
    "capitals_per_letter",
    "digits_per_word",
    "words_per_line",
    "distinct_words",
    "distinct_lines",
)

_CLASSES = [
    np.isin(np.arange(256), np.frombuffer(chars, np.uint8))
    for chars in (b"#$%&*|<>{}=~^_\\@+/", b"!?", b".,;:", bytes(range(65, 91)), b"0123456789")
]
_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """``STATISTICS`` of every whole text; all 0 for null and empty texts."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for at, to in runs(texts):
        data, ends = text_bytes(texts[at:to])

        def per_text(flags: np.ndarray, ends: np.ndarray = ends) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(flags), ends))

        starts, stops = word_spans(data, ends)
        words = np.diff(np.searchsorted(starts, ends))
        symbols, exclamations, stops_and_commas, capitals, digits = (per_text(c[data]) for c in _CLASSES)
        lines_from, lines_to = word_spans(data, ends, _LINE_END)
        lines = np.diff(np.searchsorted(lines_from, ends))
        some = np.maximum(words, 1)
        out[at:to] = np.column_stack(
            [
                np.log1p(words),
                np.diff(ends) / some,
                symbols / some,
                exclamations / some,
                stops_and_commas / some,
                capitals / np.maximum(per_text(_LETTERS[data]), 1),
                digits / some,
                words / np.maximum(lines, 1),
                _distinct(span_hashes(data, starts, stops), words) / some,
                _distinct(span_hashes(data, lines_from, lines_to), lines) / np.maximum(lines, 1),
            ]
        )
    return pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))


_LINE_END = np.arange(256) == 0x0A


def _distinct(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Distinct hashes of each text, given how many it has."""
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return np.bincount(t[new], minlength=len(counts))


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their logistic weights."""

    bias: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, statistics: Column) -> Column:
        """Probability as an expression over an array of statistics."""
        logit = F.lit(self.bias)
        for conditions, weight in self.rules:
            met = F.lit(True)
            for index, sign, bound in conditions:
                met = met & (statistics[index] <= bound if sign == "<=" else statistics[index] > bound)
            logit = logit + F.when(met, F.lit(weight)).otherwise(F.lit(0.0))
        return 1.0 / (1.0 + F.exp(-logit))


def tree_rules(debug_string: str) -> set[tuple[Condition, ...]]:
    """Every path from the root of a printed tree to an inner or leaf node."""
    path: list[tuple[int, Condition]] = []
    found = set()
    for line in debug_string.splitlines():
        match = _SPLIT.match(line)
        if not match:
            continue
        depth = len(match[1])
        path = [p for p in path if p[0] < depth] + [(depth, (int(match[2]), match[3], float(match[4])))]
        found.add(tuple(sorted({c for _, c in path})))
    return found


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 20_000,
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Learn from at most ``max_rows`` labelled documents.

    Without rows of both classes there is nothing to tell apart; the ensemble
    then has no rule and gives every text the share of the label.
    """
    sample = labelled_sample(docs.select(key, text), labels, key, label, max_rows)
    rows = stored(
        sample.select(
            F.col(key).alias("key"),
            F.col("__label").cast("double").alias("label"),
            text_statistics(text).alias("statistics"),
        ),
        "labelled-statistics",
    ).coalesce(8)
    n, positive = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, n):
        share = (positive + 1) / (n + 2)
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    data = rows.withColumn("features", array_to_vector("statistics")).sort("key").coalesce(4).cache()
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=7, labelCol="label", featureSubsetStrategy="onethird", minInstancesPerNode=5
    ).fit(data)
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)))
    # The sample is bounded and a row is a few numbers, so the lasso is fitted here.
    sampled = data.select("label", "statistics").toPandas()
    data.unpersist()
    x = np.vstack(sampled["statistics"])
    met = np.column_stack([rule_holds(r, x) for r in rules]).astype(float)
    bias, weights = fit_lasso(met, sampled["label"].to_numpy(), penalty)
    return RuleEnsemble(bias, tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w))


def rule_holds(conditions: tuple[Condition, ...], x: np.ndarray) -> np.ndarray:
    """The rows of a statistics matrix that meet every condition of a rule."""
    return np.logical_and.reduce([x[:, i] <= b if sign == "<=" else x[:, i] > b for i, sign, b in conditions])


def fit_lasso(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 500) -> tuple[float, np.ndarray]:
    """Logistic weights with an L1 penalty, by accelerated proximal gradient;
    the bias is free.  Most weights end at exactly 0."""
    x = np.column_stack([np.ones(len(x)), x])
    step = 4.0 * len(x) / np.linalg.norm(x, 2) ** 2
    shrink = np.full(x.shape[1], penalty * step)
    shrink[0] = 0
    w = ahead = np.zeros(x.shape[1])
    momentum = 1.0
    for _ in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -35, 35))) - y) / len(x)
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - w)
        w, momentum = new, following
    return float(w[0]), w[1:]


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts are scored from statistics of 0.  Existing columns of
    these names are replaced.
    """
    # A lambda's argument is computed once, however many rules refer to it.
    once = F.array(text_statistics(text))
    scored = docs.withColumn("score", F.transform(once, ensemble.score)[0])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
