"""Quality scores learned from preferences: of two documents, which one is better.

A Bradley-Terry model gives each document a score such that the difference of two scores is the
log odds of preferring one to the other. It is fitted by logistic loss on feature differences of
pairs, and a quantile of the scores separates good from bad.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.llm.quality_rules import measure

#: Labelled documents that a fit uses at most, chosen by hash, and preference pairs drawn from them.
MAX_LABELLED = 20_000
N_PAIRS = 100_000
STEPS = 25
RIDGE = 1e-3

#: What a score sees of a text, from its measurements; all lie between 0 and about 1.
FEATURES = {
    "length": "least(ln(1 + m.n_words) / 10, 1)",
    "word_length": "coalesce(least(m.word_chars / m.n_words, 30), 0) / 30",
    "symbols": "coalesce(least(m.n_symbols / m.n_words, 1), 0)",
    "repeated_lines": "coalesce(m.n_dup_lines / m.n_lines, 0)",
    "repeated_words": "coalesce(m.n_repeat_words / m.n_words, 0)",
    "capitals": "m.n_upper / (1 + m.n_upper + m.n_lower)",
    "lines": "coalesce(least(m.n_lines / m.n_words, 1), 0)",
}


@dataclass(frozen=True)
class QualityModel:
    weights: list[float]
    threshold: float


def _features() -> list[Column]:
    safe = {name: rule.replace("/ m.n_words", "/ nullif(m.n_words, 0)").replace("/ m.n_lines", "/ nullif(m.n_lines, 0)") for name, rule in FEATURES.items()}
    return [F.expr(rule).cast("double").alias(name) for name, rule in safe.items()]


def fit_preferences(good: np.ndarray, bad: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights for which good rows score above bad ones; Newton steps on a sample of pairs."""
    draw = np.random.default_rng(seed)
    better, worse = (rows[draw.integers(0, len(rows), N_PAIRS)] for rows in (good, bad))
    difference, weights = better - worse, np.zeros(good.shape[1])
    for _ in range(STEPS):
        doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -50, 50)))
        slope = difference.T @ doubt / N_PAIRS - RIDGE * weights
        curve = (difference * (doubt * (1 - doubt))[:, None]).T @ difference / N_PAIRS + RIDGE * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most MAX_LABELLED labelled documents are used. The threshold is the quantile of their
    scores at the share of bad ones. Rows without a usable label are left out; several labels of
    a document count by their majority. Without documents of both kinds every score is even.
    """
    votes = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
    chosen = votes.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(2 * MAX_LABELLED)
            .select("good", measure("text").alias("m")).select("good", *_features()).toPandas())
    x, good = rows[list(FEATURES)].to_numpy(float), rows["good"].to_numpy(bool)
    if good.all() or not good.any():
        return QualityModel([0.0] * len(FEATURES), 0.0)
    weights = fit_preferences(x[good], x[~good])
    return QualityModel(weights.tolist(), float(np.quantile(x @ weights, 1 - good.mean(), method="midpoint")))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: doc_id and ``score``, the chance to be preferred to one at the threshold.

    Null and empty texts are scored like any other, by features that are all zero. Other columns
    are not read.
    """
    measured = docs.select("doc_id", measure("text").alias("m")).select("doc_id", *_features())
    total = reduce(add, [F.col(name) * weight for name, weight in zip(FEATURES, model.weights)], F.lit(-model.threshold))
    return measured.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
