"""Scoring texts for toxicity with a classifier that learns from toxic and unlabelled texts.

Confirmed toxic texts are few, and nobody confirms the harmless ones.
Non-negative positive-unlabelled learning needs no negatives: the risk on
unlabelled texts, less the share of it that toxic texts among them account
for, estimates the risk on harmless texts.  When a flexible model drives that
estimate below zero it has begun to overfit, and the step is taken back.

A text is the set of its character five-grams, hashed, so that insults count
in any language and inside compound words.  The classifier is linear, held in
one numpy array, and sent to the tasks that score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, BITS = 5, 18

#: Features that the classifier weighs, and the penalty on their squared weights.
FEATURES, PENALTY = 1000, 1e-3

#: About how many texts of either kind the classifier is fitted on at most.
MAX_TOXIC, MAX_UNLABELLED = 2000, 4000


def grams(text: str | None) -> np.ndarray:
    """The hashed character five-grams of a text, each once."""
    data = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-8", "replace"), np.uint8)
    if len(data) < GRAM:
        return np.zeros(0, np.uint32)
    code = np.zeros(len(data) - GRAM + 1, np.uint32)
    for i in range(GRAM):
        code = code * np.uint32(0x01000193) ^ data[i : i + len(code)]
    seen = np.zeros(1 << BITS, bool)
    seen[(code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    return np.flatnonzero(seen).astype(np.uint32)


def frequencies(rows: list[np.ndarray]) -> np.ndarray:
    """How many of the texts hold each feature."""
    return np.bincount(np.concatenate([np.zeros(0, np.uint32), *rows]), minlength=1 << BITS)


def telling(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """The features that toxic texts hold most significantly more often; few examples support few features."""
    p, u = frequencies(toxic), frequencies(unlabelled)
    n, m = len(toxic), len(unlabelled)
    share = (p + u + 1) / (n + m + 2)
    lift = (p / n - u / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))
    return np.sort(np.argsort(-lift, kind="stable")[: min(FEATURES, n)])


def table(rows: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    """One row per text, one column per feature: whether the text holds it."""
    return np.array([np.isin(features, row, assume_unique=True) for row in rows], np.float32).reshape(-1, len(features))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 200, rate: float = 0.05) -> np.ndarray:
    """Weights, the last one the bias, that minimise the non-negative risk under the logistic loss."""
    toxic, unlabelled = (np.column_stack([x, np.ones(len(x), np.float32)]) for x in (toxic, unlabelled))
    weights, mean, square = (np.zeros(toxic.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        p, u = toxic @ weights, unlabelled @ weights
        harmless = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        slope = unlabelled.T @ sigmoid(u) / len(u) - prior * (toxic.T @ sigmoid(p)) / len(p)
        if harmless < 0:
            slope = -slope
        else:
            slope = slope + prior * (toxic.T @ (sigmoid(p) - 1)) / len(p)
        slope[:-1] += PENALTY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = (weights - rate * change).astype(np.float32)
    return weights


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> np.ndarray:
    """A weight for every hashed five-gram, and the bias last, fitted on bounded samples.

    ``labels`` has the ids of labelled texts and ``toxic``, 1 or 0.  Only the
    toxic ones serve as examples; the labels as a whole give the share of toxic
    texts to expect.  All of ``docs`` may serve as unlabelled texts.  Without
    toxic examples every text scores zero.
    """
    key = F.col(f"`{doc_id}`")
    known = labels.filter(key.isNotNull() & F.col("toxic").isNotNull())
    counts = known.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    model = np.zeros((1 << BITS) + 1, np.float32)
    model[-1] = -30

    def some(rows: DataFrame, total: int, most: int) -> DataFrame:
        return rows.filter(F.pmod(F.xxhash64(key), F.lit(max(1, -(-total // most)))) == 0).limit(2 * most)

    # The examples' ids are bounded, so they can be sent to the texts.
    chosen = some(known.filter("toxic = 1").select(key).distinct(), counts["toxic"], MAX_TOXIC)
    toxic = [grams(row[0]) for row in docs.join(F.broadcast(chosen), doc_id).select(f"`{text}`").limit(4 * MAX_TOXIC).collect()]
    if not toxic:
        return model
    unlabelled = [grams(row[0]) for row in some(docs, docs.count(), MAX_UNLABELLED).select(f"`{text}`").collect()]
    features = telling(toxic, unlabelled)
    weights = fit(table(toxic, features), table(unlabelled, features), counts["toxic"] / counts["n"])
    model[features], model[-1] = weights[:-1], weights[-1]
    return model


def score(texts: Column, model: np.ndarray) -> Column:
    """The score of each text, from 0 to 1; null and empty texts score like texts without any feature."""

    def rate(column: pd.Series) -> pd.Series:
        return pd.Series(sigmoid(np.array([model[grams(text)].sum() + model[-1] for text in column], np.float64)))

    return F.pandas_udf(rate, "double")(texts)
