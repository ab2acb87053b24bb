"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each
term; the product of two vectors is the weight of the pair.  So an insult that
is harmless alone and a group name that is harmless alone can be toxic
together, which additive weights cannot express.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.llm.common import labelled_sample, stored

BUCKETS = 1 << 20
_WORD = re.compile(r"\w+")
_STEMS = (5, 6, 7)
_REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class FactorizationMachine:
    """``slots`` maps hash buckets to rows of ``weights`` and ``factors``
    (-1: the bucket carries no information)."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of the label for each row's distinct slots."""
        sizes = np.array([len(r) for r in rows])
        logit = np.full(len(rows), self.bias)
        full = np.flatnonzero(sizes)
        if len(full):
            flat = np.concatenate([rows[i] for i in full]).astype(np.int64)
            starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
            v = self.factors[flat]
            total = np.add.reduceat(v, starts)
            squares = np.add.reduceat((v * v).sum(axis=1), starts)
            logit[full] += np.add.reduceat(self.weights[flat], starts) + 0.5 * ((total * total).sum(axis=1) - squares)
        return 1.0 / (1.0 + np.exp(-np.clip(logit, -35, 35)))


class TermHasher:
    """Distinct slots of a text's terms: its lower-case words, and the first
    five to seven letters of longer words, which inflected forms share.  Words
    already hashed are remembered up to a bound."""

    def __init__(self, slots: np.ndarray):
        self.slots, self.known = slots, {}

    def __call__(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        known, found = self.known, set()
        for word in set(_WORD.findall(text.lower())):
            slots = known.get(word)
            if slots is None:
                if len(known) >= _REMEMBERED_WORDS:
                    known.clear()
                terms = [word, *(f"{word[:n]}-" for n in _STEMS if len(word) > n)]
                buckets = [zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in terms]
                slots = known[word] = tuple(int(s) for s in self.slots[buckets] if s >= 0)
            if slots:
                found.update(slots)
        return np.fromiter(sorted(found), np.int32, len(found))


def train_machine(
    rows: list[np.ndarray], y: np.ndarray, width: int, factors: int = 8, epochs: int = 60, seed: int = 7
) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors by mini-batch AdaGrad on the logistic loss."""
    rng = np.random.default_rng(seed)
    y = np.asarray(y, dtype=np.float32)
    rate = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    bias = np.float32(np.log(rate / (1 - rate)))
    w = np.zeros(width, np.float32)
    v = rng.normal(0, 0.02, (width, factors)).astype(np.float32)
    sum_w, sum_v, sum_b = np.full(width, 1e-4, np.float32), np.full(v.shape, 1e-4, np.float32), 1e-4
    step, decay, batch = 0.2, 1e-2, 512
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            x = np.zeros((len(part), width), np.float32)
            for i, k in enumerate(part):
                x[i, rows[k]] = 1
            total = x @ v
            logit = bias + x @ w + 0.5 * ((total * total).sum(axis=1) - x @ (v * v).sum(axis=1))
            error = (1 / (1 + np.exp(-np.clip(logit, -35, 35))) - y[part]) / len(part)
            grad_w = x.T @ error + decay / len(part) * w
            grad_v = x.T @ (error[:, None] * total) - v * (x.T @ error)[:, None] + decay / len(part) * v
            grad_b = error.sum()
            sum_w += grad_w**2
            sum_v += grad_v**2
            sum_b += grad_b**2
            w -= step * grad_w / np.sqrt(sum_w)
            v -= step * grad_v / np.sqrt(sum_v)
            bias -= step * grad_b / np.sqrt(sum_b)
    return float(bias), w, v


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 20_000,
    terms: int = 512,
) -> FactorizationMachine:
    """Learn from at most ``max_rows`` labelled documents.

    The ``terms`` hash buckets that tell the classes apart best (chi-square
    over all sampled rows) become features.  Without any labelled row the
    machine scores every text 0.5.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = TermHasher(np.arange(BUCKETS, dtype=np.int32))
        for batch in batches:
            yield pd.DataFrame({"label": batch["__label"], "buckets": [buckets(t) for t in batch[text]]})

    sample = labelled_sample(docs.select(key, text), labels, key, label, max_rows)
    rows = stored(sample.select("__label", text).mapInPandas(hashed, "label int, buckets array<int>"), "labelled-terms")
    n, positive = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = (
        rows.select("label", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("label").alias("n"), F.sum("label").alias("positive"))
        .filter("n >= 3")
        .toPandas()
    )
    slots = np.full(BUCKETS, -1, np.int32)
    if n and len(counts):
        expected = counts["n"] * positive / n
        chi = (counts["positive"] - expected) ** 2 / np.maximum(expected * (1 - counts["n"] / (n + 1)), 1e-9)
        best = counts.assign(chi=chi).sort_values(["chi", "bucket"], ascending=[False, True]).head(terms)["bucket"]
        slots[best.to_numpy()] = np.arange(len(best), dtype=np.int32)
    width = int(slots.max()) + 1
    if not width:
        prior = (positive + 1) / (n + 2)
        return FactorizationMachine(slots, float(np.log(prior / (1 - prior))), np.zeros(1), np.zeros((1, 1)))

    def selected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [slots[np.asarray(b, dtype=np.int64)] for b in batch["buckets"]]
            yield pd.DataFrame({"label": batch["label"], "slots": [np.sort(f[f >= 0]) for f in found]})

    data = rows.mapInPandas(selected, "label int, slots array<int>").toPandas()
    features = [np.asarray(s, dtype=np.int64) for s in data["slots"]]
    # Training goes through the rows in an order that partitioning can't change.
    order = sorted(range(len(features)), key=lambda i: (int(data["label"][i]), features[i].tobytes()))
    return FactorizationMachine(
        slots, *train_machine([features[i] for i in order], data["label"].to_numpy()[order], width)
    )


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Whole texts are scored.  Null and empty texts get the score of a text
    without informative terms.  Existing columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = TermHasher(machine.slots)
        for batch in batches:
            yield pd.Series(machine.scores([hasher(t) for t in batch]))

    return docs.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
